"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Alternates large-star and small-star steps: each moves links towards the smallest known
    neighbour, until every node is linked to its component's smallest node alone.  A step is two
    aggregations and joins; its result is written out, so lineage stays short.
    """
    a, b = F.col("a"), F.col("b")
    pairs = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    pairs, before = materialize(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("x")).select("x.a", "x.b").filter(a != b).distinct()
        pairs = materialize(small, "links")
    roots = pairs.select(b.alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(a.alias("node"), b.alias("component")).union(roots)
