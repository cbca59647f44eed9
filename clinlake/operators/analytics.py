"""Population analytics over analysis records, events and embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MI_ATTRIBUTES = ("age_group", "gender", "primary_diagnosis_code", "medication_code", "procedure_code")

# Disease domains by the first letter of an ICD-10 diagnosis code.
DISEASE_DOMAINS = {
    "cancer": "C", "endocrine": "E", "mental": "F", "nervous": "G", "circulatory": "I",
    "respiratory": "J", "digestive": "K", "musculoskeletal": "M", "genitourinary": "N",
}


def mutual_information(records: DataFrame, attributes: Sequence[str] = MI_ATTRIBUTES) -> DataFrame:
    """Mutual information (nats) of every attribute pair, null a category of its own.

    Each record is expanded into one row per attribute pair; a single
    aggregation (combined map-side) counts value pairs.
    """
    pairs = list(combinations(attributes, 2))
    expanded = records.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
        for a, b in pairs
    ])).alias("p")).select("p.*")
    joint = expanded.groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    return _information(joint)


def _information(joint: DataFrame) -> DataFrame:
    """Mutual information of ``a`` and ``b`` from weights ``c`` of their value pairs ``(x, y)``.

    It is the entropy of ``x`` plus that of ``y`` less that of both; each is a sum that
    combines map-side, so no attribute pair is gathered in one task.
    """
    def spread(name: str, *values: str) -> DataFrame:
        weights = joint.groupBy("a", "b", *values).agg(F.sum("c").cast("double").alias("c"))
        return weights.groupBy("a", "b").agg(F.sum(F.col("c") * F.log("c")).alias(name), F.sum("c").alias(f"n_{name}"))

    sums = spread("xy", "x", "y").join(spread("x", "x"), ["a", "b"]).join(spread("y", "y"), ["a", "b"])
    mi = (F.col("xy") - F.col("x") - F.col("y")) / F.col("n_xy") + F.log("n_xy")
    return sums.select("a", "b", F.greatest(mi, F.lit(0.0)).alias("mi"))


def colour_attributes(attributes: Sequence[str], mi: dict[tuple[str, str], float], threshold: float) -> list[tuple[str, int]]:
    """Greedy colouring of the weak-dependence graph in list order.

    Attributes whose mutual information is below ``threshold`` are neighbours
    and never share a group, so every two attributes in a group are strongly
    dependent.  The graph has one node per attribute.
    """
    groups: dict[str, int] = {}
    for a in attributes:
        taken = set()
        for b, g in groups.items():
            v = mi.get((a, b), mi.get((b, a)))
            if v is not None and v < threshold:
                taken.add(g)
        g = 0
        while g in taken:
            g += 1
        groups[a] = g
    return list(groups.items())


def attribute_groups(records: DataFrame, attributes: Sequence[str], threshold: float = 0.05) -> DataFrame:
    """``attribute, group``: correlated attributes share a slice."""
    mi_rows = mutual_information(records, attributes).collect()  # one row per attribute pair
    mi = {(r["a"], r["b"]): float(r["mi"]) for r in mi_rows}
    spark = records.sparkSession
    return spark.createDataFrame(colour_attributes(attributes, mi, threshold), "attribute string, group int")


def release_utility(records: DataFrame, groups: Sequence[tuple[str, int]]) -> DataFrame:
    """How much dependence between attributes survives slicing, pair by pair.

    ``records`` carry the ``bucket_id`` they are released in; ``groups`` names each
    attribute's column group.  ``mi_before`` is the mutual information in the records,
    ``mi_after`` that of the release averaged over all permutations: inside a bucket,
    columns of different groups are independent.  Values below 1e-9 are given as 0;
    both are null without records.  The average has a row per pair of values that meet
    in a bucket, so it grows with the code lists, not with the records.
    """
    group_of = dict(groups)
    pairs = [(a, b, group_of[a] == group_of[b]) for a, b in combinations(group_of, 2)]
    listed = records.sparkSession.createDataFrame(pairs, "a string, b string, same_group boolean")
    values = records.select("bucket_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in group_of])).alias("v"))
    counts = values.groupBy("bucket_id", "v.attribute", "v.value").agg(F.count(F.lit(1)).alias("n"))
    sizes = records.groupBy("bucket_id").agg(F.count(F.lit(1)).alias("size"))
    left = counts.join(sizes, "bucket_id").withColumnRenamed("attribute", "a").join(listed.filter("not same_group"), "a") \
        .select("bucket_id", "a", "b", F.col("value").alias("x"), (F.col("n") / F.col("size")).alias("share"))
    right = counts.select("bucket_id", F.col("attribute").alias("b"), F.col("value").alias("y"), "n")
    joint = left.join(right, ["bucket_id", "b"]).groupBy("a", "b", "x", "y").agg(F.sum(F.col("share") * F.col("n")).alias("c"))
    before = mutual_information(records, list(group_of)).withColumnRenamed("mi", "before")
    after = _information(joint).withColumnRenamed("mi", "after")

    def tidy(mi: Column) -> Column:
        return F.when(mi < 1e-9, 0.0).otherwise(mi)

    return listed.join(before, ["a", "b"], "left").join(after, ["a", "b"], "left").select(
        "a", "b", "same_group", tidy(F.col("before")).alias("mi_before"),
        tidy(F.when(F.col("same_group"), F.col("before")).otherwise(F.col("after"))).alias("mi_after"))


def cooccurrence_correlation(records: DataFrame, events: DataFrame,
                             domains: dict[str, str] | None = None) -> DataFrame:
    """Pearson correlation of per-patient disease-domain flags for every domain pair.

    Each patient's domains become a bit mask in one aggregation by patient;
    pair counts are then sums of bit products in one global aggregation, so
    no self-join or pair expansion is needed.  Patients are all ``records``
    rows, including those without diagnoses.
    """
    domains = dict(DISEASE_DOMAINS if domains is None else domains)
    names = sorted(domains)
    bit_of = {d: i for i, d in enumerate(names)}
    diag = events.filter(F.col("kind") == "diagnosis").select("patient_id", "code")
    bit = F.lit(0).cast("bigint")
    for d in names:
        bit = F.when(F.col("code").startswith(domains[d]), F.lit(1 << bit_of[d])).otherwise(bit)
    masks = diag.groupBy("patient_id").agg(F.bit_or(bit).alias("mask"))
    people = records.select("patient_id").join(masks, "patient_id", "left") \
        .select(F.coalesce("mask", F.lit(0)).alias("mask"))

    def has(d: str) -> Column:
        return F.shiftright(F.col("mask"), bit_of[d]).bitwiseAND(1)

    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(has(d)).alias(f"s_{d}") for d in names]
    aggs += [F.sum(has(a) * has(b)).alias(f"p_{a}_{b}") for a, b in combinations(names, 2)]
    totals = people.agg(*aggs)
    rows = []
    for a, b in combinations(names, 2):
        n, na, nb, nab = (F.col("n").cast("double"), F.col(f"s_{a}").cast("double"),
                          F.col(f"s_{b}").cast("double"), F.col(f"p_{a}_{b}").cast("double"))
        denom = F.sqrt(na * (n - na) * nb * (n - nb))
        r = F.when((denom > 0), (n * nab - na * nb) / denom)
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             F.coalesce(F.col(f"p_{a}_{b}"), F.lit(0)).cast("bigint").alias("n_both"),
                             r.alias("r")))
    return totals.select(F.inline(F.array(*rows)))


ROLLUP_DIMS = ("age_group", "diagnosis_category", "medication_class")


def embedding_rollup(embeddings: DataFrame, dims: Sequence[str] = ROLLUP_DIMS, model_version: str = "v1") -> DataFrame:
    """Count and element-wise mean embedding at every level of the dimension hierarchy.

    Level 0 is all rows, level ``i`` groups by the first ``i`` dimensions.
    Exact repeated rows count once.  Vectors are averaged whole within the finest
    groups; the coarser levels combine those few means, weighted by their counts.
    """
    rows = embeddings.filter(F.col("model_version") == model_version).distinct()
    vector = array_to_vector(F.col("embedding").cast("array<double>"))
    finest = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(vector).alias("mean"))
    levels = finest.rollup(*dims).agg(
        (F.lit(len(dims)) - sum(F.grouping(d).cast("int") for d in dims)).alias("level"),
        F.sum("n").alias("n"), Summarizer.mean(F.col("mean"), F.col("n").cast("double")).alias("mean"))
    return levels.select(F.col("level").cast("int").alias("level"), *dims, "n",
                         vector_to_array("mean").alias("mean_embedding"))


def readmitted_stays(encounters: DataFrame, readmit_days: int = 30, inpatient_class: str = "IMP") -> DataFrame:
    """Every inpatient stay that has ended, and whether the patient was readmitted after it.

    A readmission is another inpatient stay starting after a stay's end and within
    ``readmit_days`` of it; it is found by one range-framed window over the patient's inpatient
    starts and ends, cut into window-length time buckets, never by pairing stays.
    """
    imp = encounters.filter((F.col("class_code") == inpatient_class) & F.col("patient_id").isNotNull()
                            & F.col("period_start").isNotNull())
    micros = F.unix_micros
    window_us = readmit_days * 86400 * 1_000_000
    # Starts and ends of inpatient stays on one time line.  The line is cut
    # into buckets as long as the readmission window: an end's window
    # (end, end + readmit_days] lies in its own bucket or the next, so each
    # start is also copied into the previous bucket and every window
    # partition covers at most two buckets of one patient -- a patient with
    # a very long history is split across many tasks.
    starts = imp.select("patient_id", "encounter_id", micros("period_start").alias("t"), F.lit(1).alias("is_start"),
                        F.lit(None).cast("bigint").alias("own_start"))
    start_bucket = F.floor(F.col("t") / F.lit(window_us))
    starts = starts.withColumn("_b", F.explode(F.array(start_bucket, start_bucket - 1)))
    ends = imp.filter(F.col("period_end").isNotNull()).select(
        "patient_id", "encounter_id", micros("period_end").alias("t"), F.lit(0).alias("is_start"),
        micros("period_start").alias("own_start"))
    ends = ends.withColumn("_b", F.floor(F.col("t") / F.lit(window_us)))
    frame = Window.partitionBy("patient_id", "_b").orderBy("t").rangeBetween(1, window_us)
    ends = starts.unionByName(ends).withColumn("starts_after", F.sum("is_start").over(frame)) \
        .filter(F.col("is_start") == 0)
    own = ((F.col("own_start") > F.col("t")) & (F.col("own_start") <= F.col("t") + F.lit(window_us))).cast("int")
    return ends.select("patient_id", "encounter_id", (F.coalesce("starts_after", F.lit(0)) > F.coalesce(own, F.lit(0))).alias("readmitted"))


def endpoint_labels(encounters: DataFrame, events: DataFrame, readmit_days: int = 30,
                    prolonged_days: int = 7, early_prefix: str = "E11.9", late_prefix: str = "E11.3",
                    inpatient_class: str = "IMP") -> DataFrame:
    """Readmission, disease progression and prolonged-stay labels per patient.

    ``encounters`` has one row per encounter (``encounter_id, patient_id,
    class_code, period_start, period_end``).  For readmissions see :func:`readmitted_stays`.
    """
    enc = encounters.filter(F.col("patient_id").isNotNull() & F.col("period_start").isNotNull())
    readmits = readmitted_stays(enc, readmit_days, inpatient_class) \
        .groupBy("patient_id").agg(F.max(F.col("readmitted").cast("int")).alias("readmit_30d"))
    long_stay = (F.col("period_end").cast("double") - F.col("period_start").cast("double")) > prolonged_days * 86400.0
    stays = enc.groupBy("patient_id").agg(
        F.max(F.when((F.col("class_code") == inpatient_class) & long_stay, 1).otherwise(0)).alias("prolonged_stay"))
    diag = events.filter(F.col("kind") == "diagnosis")
    prog = diag.groupBy("patient_id").agg(
        F.max(F.when(F.col("code").startswith(late_prefix), F.col("ts"))).alias("late"),
        F.min(F.when(F.col("code").startswith(early_prefix), F.col("ts"))).alias("early"),
    ).select("patient_id", F.when(F.col("late") > F.col("early"), 1).otherwise(0).alias("progression"))
    return stays.join(readmits, "patient_id", "left").join(prog, "patient_id", "left").select(
        "patient_id",
        F.coalesce("readmit_30d", F.lit(0)).cast("int").alias("readmit_30d"),
        F.coalesce("progression", F.lit(0)).cast("int").alias("progression"),
        F.col("prolonged_stay").cast("int").alias("prolonged_stay"),
    )


def progression_times(events: DataFrame, early_prefix: str = "E11.9", late_prefix: str = "E11.3") -> DataFrame:
    """Patients with the earlier diagnosis: its time ``start``, that of the later one ``late``, and their ``last`` event.

    Those who have the later diagnosis from the start on are left out.
    """
    def first(prefix: str) -> Column:
        return F.min(F.when((F.col("kind") == "diagnosis") & F.col("code").startswith(prefix), F.col("ts")))

    people = events.filter(F.col("ts").isNotNull() & F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        first(early_prefix).alias("start"), first(late_prefix).alias("late"), F.max("ts").alias("last"))
    return people.filter(F.col("start").isNotNull() & (F.col("late").isNull() | (F.col("late") > F.col("start"))))


def progression_curve(events: DataFrame, early_prefix: str = "E11.9", late_prefix: str = "E11.3") -> DataFrame:
    """Kaplan-Meier estimate of staying free of a later diagnosis, by 30-day month since the earlier one.

    Patients whose record ends without the later diagnosis count as censored at their last event.
    Patients are reduced to counts per month first; only those few rows are accumulated in order.
    """
    cohort = progression_times(events, early_prefix, late_prefix)
    stayed = F.unix_micros(F.coalesce("late", "last")) - F.unix_micros("start")
    months = cohort.groupBy(F.floor(stayed / F.lit(30 * 86400 * 1_000_000)).cast("int").alias("month")).agg(
        F.count("late").alias("n_events"), F.count_if(F.col("late").isNull()).alias("n_censored"))
    later = Window.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("at_risk", F.sum(F.col("n_events") + F.col("n_censored")).over(later)).select(
        "month", "at_risk", "n_events", "n_censored",
        F.product(1 - F.col("n_events") / F.col("at_risk")).over(so_far).alias("event_free"))


def latest_encounters(latest: DataFrame) -> DataFrame:
    """Encounters from the latest-copy resource frame of :mod:`clinlake.operators.events`."""
    from clinlake.functions.parsing import parse_instant, ref_id

    r = F.col("r")
    return latest.filter(F.col("resource_type") == "Encounter").select(
        F.col("resource_id").alias("encounter_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        r["class"]["code"].alias("class_code"),
        parse_instant(r["period"]["start"]).alias("period_start"),
        parse_instant(r["period"]["end"]).alias("period_end"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``records`` and ``coded_events``.
def mutual_information_select(attributes=MI_ATTRIBUTES) -> str:
    parts = []
    for a, b in combinations(attributes, 2):
        parts.append(f"""
SELECT '{a}' AS a, '{b}' AS b, greatest(coalesce(sum(c / n * ln(c * n / (cx * cy))), 0), 0) AS mi FROM (
  SELECT c, sum(c) OVER (PARTITION BY x) AS cx, sum(c) OVER (PARTITION BY y) AS cy, sum(c) OVER () AS n
  FROM (SELECT {a} AS x, {b} AS y, count(*) AS c FROM records GROUP BY ALL))""")
    return " UNION ALL ".join(parts)


def cooccurrence_select(domains=None) -> str:
    domains = dict(DISEASE_DOMAINS if domains is None else domains)
    flags = ", ".join(
        f"max(CASE WHEN e.kind = 'diagnosis' AND starts_with(e.code, '{letter}') THEN 1 ELSE 0 END) AS {name}"
        for name, letter in sorted(domains.items()))
    parts = []
    for a, b in combinations(sorted(domains), 2):
        parts.append(f"""
SELECT '{a}' AS a, '{b}' AS b, sum({a} * {b}) AS n_both,
       CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS r FROM flags""")
    return (f"flags AS (SELECT r.patient_id, {flags} FROM records r LEFT JOIN coded_events e USING (patient_id) GROUP BY r.patient_id)",
            " UNION ALL ".join(parts))


ENDPOINT_LABELS_BLOCK = """
enc_latest AS (
  SELECT resource_id AS encounter_id, {patient} AS patient_id, json_extract_string(res, '$.class.code') AS class_code,
         {start} AS period_start, {end} AS period_end
  FROM latest WHERE resource_type = 'Encounter'
),
enc_ok AS (SELECT * FROM enc_latest WHERE patient_id IS NOT NULL AND period_start IS NOT NULL),
imp AS (SELECT * FROM enc_ok WHERE class_code = 'IMP'),
readmit AS (
  SELECT DISTINCT a.patient_id FROM imp a JOIN imp b
    ON a.patient_id = b.patient_id AND a.encounter_id IS DISTINCT FROM b.encounter_id
   AND a.period_end IS NOT NULL AND b.period_start > a.period_end AND b.period_start <= a.period_end + INTERVAL 30 DAYS
),
prog AS (
  SELECT patient_id FROM coded_events WHERE kind = 'diagnosis' GROUP BY patient_id
  HAVING max(CASE WHEN starts_with(code, 'E11.3') THEN ts END) > min(CASE WHEN starts_with(code, 'E11.9') THEN ts END)
)"""

ENDPOINT_LABELS_SELECT = """
SELECT p.patient_id,
       CASE WHEN p.patient_id IN (SELECT patient_id FROM readmit) THEN 1 ELSE 0 END AS readmit_30d,
       CASE WHEN p.patient_id IN (SELECT patient_id FROM prog) THEN 1 ELSE 0 END AS progression,
       max(CASE WHEN class_code = 'IMP' AND epoch(period_end) - epoch(period_start) > 7 * 86400 THEN 1 ELSE 0 END) AS prolonged_stay
FROM enc_ok p GROUP BY p.patient_id"""

PROGRESSION_CURVE_SELECT = """
, people AS (
  SELECT min(ts) FILTER (WHERE kind = 'diagnosis' AND starts_with(code, 'E11.9')) AS s,
         min(ts) FILTER (WHERE kind = 'diagnosis' AND starts_with(code, 'E11.3')) AS e, max(ts) AS l
  FROM coded_events WHERE ts IS NOT NULL AND patient_id IS NOT NULL GROUP BY patient_id
),
stays AS (SELECT CAST(floor((epoch_us(coalesce(e, l)) - epoch_us(s)) / 2592000000000) AS INTEGER) AS month, e
          FROM people WHERE s IS NOT NULL AND (e IS NULL OR e > s)),
months AS (
  SELECT month, (SELECT count(*) FROM stays x WHERE x.month >= y.month) AS at_risk,
         count(e) AS n_events, count(*) - count(e) AS n_censored
  FROM stays y GROUP BY month
)
SELECT *, (SELECT product(1 - x.n_events / x.at_risk) FROM months x WHERE x.month <= m.month) AS event_free FROM months m"""

EMBEDDING_ROLLUP_SQL = """
WITH rows AS (SELECT DISTINCT * FROM patient_embeddings WHERE model_version = 'v1'),
x AS (SELECT age_group, diagnosis_category, medication_class, unnest(embedding) AS v,
             generate_subscripts(embedding, 1) AS pos FROM rows),
g AS (
  SELECT age_group, diagnosis_category, medication_class, pos,
         3 - (grouping(age_group) + grouping(diagnosis_category) + grouping(medication_class)) AS level,
         avg(CAST(v AS DOUBLE)) AS m, count(*) AS n
  FROM x GROUP BY GROUPING SETS ((age_group, diagnosis_category, medication_class, pos),
                                 (age_group, diagnosis_category, pos), (age_group, pos), (pos))
)
SELECT CAST(level AS INTEGER) AS level, age_group, diagnosis_category, medication_class, max(n) AS n,
       list(m ORDER BY pos) AS mean_embedding
FROM g GROUP BY level, age_group, diagnosis_category, medication_class"""


def attribute_groups_select(attributes, threshold: float, mi_sql: str) -> str:
    """Reference SQL (DuckDB): greedy colouring in list order, unrolled over ``attributes``."""
    pivot = ", ".join(f"max(CASE WHEN a = '{a}' AND b = '{b}' THEN mi END) AS \"{a}|{b}\""
                      for a, b in combinations(attributes, 2))
    cols = []
    for k, attr in enumerate(attributes):
        conflicts = []
        for g in range(len(attributes)):
            clash = " OR ".join(f"(\"{attributes[j]}|{attr}\" < {threshold} AND g{j} = {g})" for j in range(k)) or "false"
            conflicts.append((g, clash))
        expr = "CASE " + " ".join(f"WHEN NOT ({clash}) THEN {g}" for g, clash in conflicts) + " END"
        cols.append(f"{expr} AS g{k}")
    unpivot = " UNION ALL ".join(f"SELECT '{a}' AS attribute, CAST(g{k} AS INTEGER) AS \"group\" FROM colours"
                                 for k, a in enumerate(attributes))
    return f", mi AS ({mi_sql}), mi_wide AS (SELECT {pivot} FROM mi), colours AS (SELECT *, {', '.join(cols)} FROM mi_wide) {unpivot}"
