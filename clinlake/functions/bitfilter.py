"""A Bloom filter as a small table of bitmaps, built and probed with SQL functions only.

A key sets two bits of one block.  The filter has a fixed number of bits, so its size is
bounded whatever the number of keys, and it may be sent to all tasks.  A full filter lets more
rows through; it never loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # bits of one bitmap that bitmap_construct_agg returns
FILTER_BITS = 1 << 26  # 8 MB


def block_of(hashed: Column, bits: int = FILTER_BITS) -> Column:
    return F.pmod(hashed, F.lit(bits // BLOCK_BITS)).cast("int")


def bits_of(hashed: Column) -> Column:
    """The two bit positions of a 64-bit hash inside its block."""
    return F.array(*[F.shiftright(hashed, n).bitwiseAND(BLOCK_BITS - 1).cast("int") for n in (30, 46)])


def bitmaps(set_bits: DataFrame) -> DataFrame:
    """One bitmap per block from rows (block, bit)."""
    return set_bits.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bitmap"))


def key_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The filter of all values of a column."""
    hashed = F.xxhash64(F.col(key))
    return bitmaps(keys.select(block_of(hashed, bits).alias("block"), F.explode(bits_of(hashed)).alias("bit")).distinct())


def with_possible(rows: DataFrame, hashed: Column, filter_table: DataFrame, flag: str,
                  bits: int = FILTER_BITS) -> DataFrame:
    """Add a boolean column: false only where the hashed key is surely not in the filter."""
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.call_function("shiftright", byte, bit.bitwiseAND(7)).bitwiseAND(1) == 1

    keyed = rows.withColumns({"_block": block_of(hashed, bits), "_bits": bits_of(hashed)})
    table = F.broadcast(filter_table.select(F.col("block").alias("_block"), F.col("bitmap").alias("_bitmap")))
    found = is_set(F.col("_bits")[0]) & is_set(F.col("_bits")[1])
    return (keyed.join(table, "_block", "left")
            .withColumn(flag, F.coalesce(found, F.lit(False))).drop("_block", "_bits", "_bitmap"))
