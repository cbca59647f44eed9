"""Distributed global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: the row's position in the total order ``order``, counting from ``start``.

    A global sort range-partitions the rows; each sorted partition numbers its
    own rows (``monotonically_increasing_id`` keeps the partition index in its
    high bits), and the per-partition row counts -- one small row per
    partition -- give each partition's offset.  No step gathers the rows in one
    task.  ``order`` must be a total order (break ties with a key).
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(_LOW_BITS))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per sort partition: bounded by the shuffle width, not by the data.
    return numbered.join(F.broadcast(offsets), "_part") \
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start)) \
        .drop("_mid", "_part", "_local", "_offset")
