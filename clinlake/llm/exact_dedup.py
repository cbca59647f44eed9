"""Exact duplicates by digest, where a Bloom filter spares most rows the shuffle.

The first pass counts which bits of a fixed-size filter more than one row sets and keeps those.
In the second pass, a row with a bit outside the kept ones has no copy and passes straight
through; only the others are grouped by digest.  The filter's size is fixed, so it can be sent to
every task.  With very many rows it fills up and more of them are grouped; results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bitfilter


def _with_possible(rows: DataFrame, hashed: Column, bits: int) -> DataFrame:
    """Add ``_possible``: false where no other row has the same hash."""
    repeated = (rows.select(bitfilter.block_of(hashed, bits).alias("block"), F.explode(bitfilter.bits_of(hashed)).alias("bit"))
                .groupBy("block", "bit").count().filter("count > 1").select("block", "bit"))
    return bitfilter.with_possible(rows, hashed, bitfilter.bitmaps(repeated), "_possible", bits)


def mark_copies(rows: DataFrame, digest_col: str, id_col: str, bits: int = bitfilter.FILTER_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows of one digest form a group, whose largest id stays.  A null digest counts as a value of
    its own.  Rows that repeat an id within a group are all returned and share its fate.  A row
    without an id stays only if its whole group has none.  ``keep_id``, ``group_size`` and ``kept``
    replace columns of these names.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    digest, key = F.col(f"`{digest_col}`"), F.col(f"`{id_col}`")
    flagged = _with_possible(rows, F.xxhash64(digest), bits)
    alone = flagged.filter(~F.col("_possible")).withColumns(
        {"keep_id": key, "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    maybe = flagged.filter("_possible")
    groups = maybe.groupBy(digest.alias("_digest")).agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
    grouped = (maybe.join(groups, digest.eqNullSafe(F.col("_digest"))).drop("_digest")
               .withColumn("kept", key.eqNullSafe(F.col("keep_id"))))
    return alone.unionByName(grouped).drop("_possible")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   bits: int = bitfilter.FILTER_BITS) -> DataFrame:
    """One document of each text, that with the largest id, with all its columns as they are.

    Null counts as the empty text.  Of rows that share text and id, or have no id, any one stays.
    """
    text, key = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct(key.alias("id")).alias("place"),
                       F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    flagged = _with_possible(rows, F.xxhash64("digest"), bits)
    alone = flagged.filter(~F.col("_possible")).select("row")
    chosen = flagged.filter("_possible").groupBy("digest").agg(F.max_by("row", "place").alias("row")).select("row")
    return alone.unionByName(chosen).select("row.*")
