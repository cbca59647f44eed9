"""Removal of boilerplate lines: lines that many distinct sites share.

A HyperLogLog sketch per line collects the sites that have it; sketches merge map-side, so a line
on every page costs one small row per task.  Estimates are good enough for lines far from the
threshold.  Lines near it get an exact count of distinct sites.

Long lines don't recur at many sites by chance.  Short ones do: "It rained." is no boilerplate.  They
go only if they sit in a template: mostly at the same edge of a document, or beside the same line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bitfilter
from clinlake.session import materialize

MIN_SITES = 5
MIN_SHARE = 0.001  # of all sites
LONG_LINE = 40  # characters from which on a line doesn't recur by chance
SAME_PLACE = 0.4  # share of its distinct surroundings in which a template's line has the same neighbour
_LOG_REGISTERS = 10
_ERROR = 4 * 1.04 / 2 ** (_LOG_REGISTERS / 2)  # four standard errors of an estimate


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _is_filled(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _line_key(line: Column) -> Column:
    """A hash of the line, whose last bit says whether the line is short."""
    bare = F.trim(line)
    return F.xxhash64(bare).bitwiseAND(-2).bitwiseOR((F.length(bare) < LONG_LINE).cast("long"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines that at least ``min_sites`` distinct sites have, from rows (line, site)."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS)).alias("sketch")).select(
        "line", F.hll_sketch_estimate("sketch").alias("sites")).filter(F.col("sites") >= min_sites * (1 - _ERROR) - 1)
    spread = materialize(spread, "line-spread")
    sure = F.col("sites") > min_sites * (1 + _ERROR) + 1
    near = spread.filter(~sure).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .filter(F.col("count") >= min_sites))
    return spread.filter(sure).select("line").union(exact.select("line"))


def template_lines(keys: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of the ``wanted`` lines that mostly have the same neighbour, from rows (keys) of line keys by document.

    The edge of a document is a neighbour too.  Equal surroundings count once, so copies of a
    document don't turn its sentences into a template.  In documents of one or two lines every line
    is at an edge; they tell nothing.
    """
    placed = F.transform("keys", lambda line, at: F.struct(
        line.alias("line"), F.get("keys", at - 1).alias("above"), F.get("keys", at + 1).alias("below")))
    around = keys.filter(F.size("keys") > 2).select(F.explode(placed).alias("p")).select("p.*").join(wanted, "line", "left_semi").distinct()
    sides = F.explode(F.array(F.struct(F.lit("above").alias("side"), F.col("above").alias("line")),
                              F.struct(F.lit("below").alias("side"), F.col("below").alias("line"))))
    beside = around.select("line", sides.alias("neighbour")).groupBy("line", "neighbour").count()
    return beside.groupBy("line").agg(F.max("count").alias("most"), (F.sum("count") / 2).alias("all")) \
        .filter(F.col("most") >= SAME_PLACE * F.col("all")).select("line")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES, min_share: float = MIN_SHARE) -> DataFrame:
    """Cut lines that ``min_sites`` or more sites share, and at least ``min_share`` of all sites.

    Lines under ``LONG_LINE`` characters must also sit in a template.  Lines are compared without
    surrounding spaces; blank lines stay.  Every document is returned with all its columns, the remaining
    text, and ``removed_lines``, which replaces a column of that name; null texts stay null.  Rows without
    a site don't count towards a line's spread, but lose boilerplate as well, as do rows without an
    id and rows that repeat one.
    """
    text, key, site = F.col(f"`{text_col}`"), F.col(f"`{id_col}`"), F.col(f"`{site_col}`").cast("string")
    # Rows that share this hash have the lines of all of them checked, so a collision does no harm.
    place = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    keys = docs.select(place.alias("place"), site.alias("site"), F.transform(F.filter(_lines(text), _is_filled), _line_key).alias("keys"))
    found = keys.select("place", "site", F.explode(F.array_distinct("keys")).alias("line"))
    n_sites = docs.agg(F.count_distinct(site)).first()[0]
    shared = materialize(boilerplate_lines(found.filter("site is not null").select("line", "site"),
                                           max(min_sites, math.ceil(min_share * n_sites))), "shared-lines")
    short = F.col("line").bitwiseAND(1) == 1
    bad = materialize(shared.filter(~short).union(template_lines(keys.select("keys"), shared.filter(short))), "boilerplate")
    cut = materialize(found.join(bad, "line").groupBy("place").agg(F.collect_set("line").alias("cut")), "cut-lines")

    # Only documents that may have such a line are shuffled to meet it.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), place.alias("place"))
    rows = bitfilter.with_possible(rows, F.xxhash64("place"), bitfilter.key_filter(cut, "place"), "possible")
    whole = rows.filter(~F.col("possible")).select("row", F.lit(None).cast("array<bigint>").alias("cut"))
    checked = whole.unionByName(rows.filter("possible").join(cut, "place", "left").select("row", "cut"))

    text = F.col(f"row.`{text_col}`")
    left = F.filter(_lines(text), lambda line: ~(_is_filled(line) & F.array_contains("cut", _line_key(line))))
    remaining = F.when(F.col("cut").isNull(), text).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("cut").isNull(), 0).otherwise(F.size(_lines(text)) - F.size(left))
    return checked.select(*[(remaining if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
                          removed.alias("removed_lines"))
