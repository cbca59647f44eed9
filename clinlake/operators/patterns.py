"""What many patients have in common: diseases they have together, and courses of care they follow.

Both are found with MLlib's distributed pattern miners.  A pattern counts from ``min_patients``
patients and ``min_share`` of all on.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.session import materialize

CATEGORY_LENGTH = 3  # leading characters of a diagnosis code that name the disease


def _support(n: int, min_patients: int, min_share: float) -> float:
    """The share of ``n`` patients that the least frequent pattern has, safe from rounding."""
    least = max(min_patients, math.ceil(round(min_share * n, 6)))
    return min(1.0, (least - 0.5) / n) if n else 1.0


def _item_sets(items: DataFrame, support: float) -> DataFrame:
    """Frequent sets of a column ``items`` of distinct values, sorted, with their number of rows."""
    found = FPGrowth(itemsCol="items", minSupport=support).fit(items).freqItemsets
    return found.select(F.array_sort("items").alias("items"), "freq")


def disease_combinations(events: DataFrame, min_patients: int = 10, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more diseases that many patients have, and how far beyond chance (``lift``)."""
    diseases = events.filter("kind = 'diagnosis'").groupBy("patient_id").agg(
        F.collect_set(F.substring("code", 1, CATEGORY_LENGTH)).alias("items"))
    diseases = materialize(diseases, "diseases")
    n = diseases.count()
    if n < min_patients:
        return diseases.sparkSession.createDataFrame([], "diseases array<string>, n_patients long, support double, lift double")
    sets = materialize(_item_sets(diseases, _support(n, min_patients, min_share)), "disease-sets")
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    chance = sets.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item") \
        .groupBy("items", "freq").agg(F.array_sort(F.collect_list("share")).alias("shares"))
    support = F.col("freq") / n
    return chance.select(F.col("items").alias("diseases"), F.col("freq").alias("n_patients"), support.alias("support"),
                         (support / F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)).alias("lift"))


def care_pathways(events: DataFrame, min_patients: int = 10, min_share: float = 0.02) -> DataFrame:
    """Sequences of two or more diagnoses, procedures and drugs that many patients go through in order.

    Each item comes strictly later than the one before; others may lie between.  ``confidence`` is
    the share of patients that go on to the last item, ``order_share`` that of those with all items
    who have them in this order.
    """
    code = F.when(F.col("kind") == "diagnosis", F.substring("code", 1, CATEGORY_LENGTH)).otherwise(F.col("code"))
    items = events.filter("ts is not null").select("patient_id", "ts", F.concat_ws(":", "kind", code).alias("item"))
    moments = items.groupBy("patient_id", "ts").agg(F.collect_set("item").alias("together"))
    courses = materialize(moments.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("ts", "together")))["together"].alias("sequence"))
                          .withColumn("items", F.array_distinct(F.flatten("sequence"))), "courses")
    n = courses.count()
    if n < min_patients:
        return courses.sparkSession.createDataFrame(
            [], "pathway array<string>, n_patients long, support double, confidence double, order_share double")
    support = _support(n, min_patients, min_share)
    found = PrefixSpan(minSupport=support, maxPatternLength=1000).findFrequentSequentialPatterns(courses.select("sequence"))
    single: Column = F.forall("sequence", lambda together: F.size(together) == 1)
    paths = materialize(found.filter(single).select(F.flatten("sequence").alias("pathway"), "freq"), "pathways")
    starts = paths.select(F.col("pathway").alias("start"), F.col("freq").alias("started"))
    sets = _item_sets(courses, support).select("items", F.col("freq").alias("with_all"))
    longer = paths.filter(F.size("pathway") > 1).withColumns({
        "start": F.slice("pathway", F.lit(1), F.size("pathway") - 1), "items": F.array_sort(F.array_distinct("pathway"))})
    return longer.join(starts, "start").join(sets, "items").select(
        "pathway", F.col("freq").alias("n_patients"), (F.col("freq") / n).alias("support"),
        (F.col("freq") / F.col("started")).alias("confidence"), (F.col("freq") / F.col("with_all")).alias("order_share"))
