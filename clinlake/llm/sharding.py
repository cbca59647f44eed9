"""K-d tree sharding: shards of near equal size whose rows have similar metadata.

Each node of the tree is split at the weighted median of its widest metadata dimension, until
there is one leaf per shard.  The medians come from a table of cells, which holds the bytes of
all rows with the same coordinates; its size depends on the number of cells, not of rows.  The
tree has one threshold per split, so it becomes a plain column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from clinlake.session import materialize

_TIES = 256  # rows with equal metadata are told apart by a hash of their key with so many values
_SLOT_ROWS = 5000  # aimed at when the rows of a shard are numbered in parts


def metadata_dimensions(source: Column, lang: Column, size: Column) -> dict[str, Column]:
    """Coordinates as small numbers: hashed names, and the size in eighths of a power of two."""
    def number(name: Column, n: int) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(name.cast("string"), F.lit(""))), F.lit(n)).cast("int")

    return {"_source": number(source, 256), "_lang": number(lang, 64), "_size": F.floor(F.log2(size) * 8).cast("int")}


def shard_by_metadata(rows: DataFrame, dimensions: dict[str, Column], size: Column, key: Column,
                      shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``dimensions`` are small whole numbers, none null.  Rows with equal coordinates may be split
    by a hash of ``key``.  Rows repeated in full get a slot each.  An empty table stays empty.
    """
    names = list(dimensions)
    points = rows.withColumns(dimensions | {"_tie": F.pmod(F.xxhash64(key), F.lit(_TIES)).cast("int"), "_bytes": size})
    cells = materialize(points.groupBy(*names, "_tie").agg(F.sum("_bytes").alias("w"), F.count("*").alias("n")), "cells")
    whole = cells.agg(F.sum("n"), *[F.max(d) - F.min(d) + 1 for d in names]).first()
    total, spans = whole[0] or 0, dict(zip(names, whole[1:]))
    cuts: dict[tuple[int, int], tuple[str, int]] = {}
    level = {0: shards} if total and shards > 1 else {}  # first shard of a node: how many it stands for
    while level:
        nodes = cells.withColumn("node", _shard(cuts, 0, shards)).filter(F.col("node").isin(list(level)))
        for node, dimension, place in _medians(nodes, level, spans).collect():
            cuts[node, level[node]] = dimension, place
        halves = [(first, n, (n + 1) // 2) for first, n in level.items() if (first, n) in cuts]
        level = {k: n for first, all_, left in halves for k, n in ((first, left), (first + left, all_ - left)) if n > 1}
    placed = points.withColumn("shard", _shard(cuts, 0, shards)).drop(*names, "_tie", "_bytes")
    return with_slots(placed, key, max(1, total // (shards * _SLOT_ROWS)))


def _shard(cuts: dict[tuple[int, int], tuple[str, int]], first: int, shards: int) -> Column:
    """The tree so far as an expression: the first shard of the node that a row lies in."""
    if (first, shards) not in cuts:
        return F.lit(first)
    (dimension, place), left = cuts[first, shards], (shards + 1) // 2
    beyond = F.col(dimension) * _TIES + F.col("_tie") > place
    return F.when(beyond, _shard(cuts, first + left, shards - left)).otherwise(_shard(cuts, first, left))


def _medians(cells: DataFrame, level: dict[int, int], spans: dict[str, int]) -> DataFrame:
    """For each node its widest dimension, and the place there that divides its bytes best."""
    widths = [F.struct(((F.max(d) - F.min(d)) / span).alias("width"), F.lit(d).alias("name")) for d, span in spans.items()]
    widest = cells.groupBy("node").agg(F.greatest(*widths)["name"].alias("dimension"))
    chosen = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in spans])
    places = (cells.join(widest, "node").withColumn("place", chosen * _TIES + F.col("_tie"))
              .groupBy("node", "dimension", "place").agg(F.sum("w").alias("w")))
    share = F.create_map(*[F.lit(x) for first, n in level.items() for x in (first, (n + 1) // 2 / n)])
    node = W.Window.partitionBy("node")
    off = F.abs(F.sum("w").over(node.orderBy("place")) - F.sum("w").over(node) * share[F.col("node")])
    return (places.withColumn("off", off).groupBy("node", "dimension")
            .agg(F.min_by("place", F.struct("off", "place")).alias("place")))


def with_slots(rows: DataFrame, key: Column, parts: int) -> DataFrame:
    """Number the rows of each shard from 0, in ``parts`` parts per shard that are numbered at once."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts)))
    before = F.sum("_n").over(W.Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    counts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n")).withColumn("_before", before).drop("_n")
    number = F.row_number().over(W.Window.partitionBy("shard", "_part").orderBy(key))
    return (rows.withColumn("_number", number).join(counts, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_number") - 1).drop("_part", "_number", "_before"))
