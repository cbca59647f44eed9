"""Drug treatments as episodes, and how lab values moved along them.

Neither ever sorts a patient's whole history in one task.  Orders are first summed up in periods as
long as an order lasts, within which there is no pause, and readings by the part of the treatment
that they fall in.  What is left for each patient is a few rows a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.functions.parsing import parse_instant, ref_id

DAY = 86_400_000_000  # microseconds


def treatment_episodes(events: DataFrame, covered_days: int = 30, pause_days: int = 60) -> DataFrame:
    """Each patient's medication orders as episodes, which no pause of over ``pause_days`` interrupts.

    An order covers ``covered_days`` from its time.  Orders without a time are left out.
    """
    covered = covered_days * DAY
    t = F.unix_micros("ts")
    orders = events.filter((F.col("kind") == "medication") & F.col("ts").isNotNull())
    periods = orders.groupBy("patient_id", F.floor(t / F.lit(covered)).alias("period")).agg(
        F.min(t).alias("first"), F.max(t).alias("last"), F.count("*").alias("n"), F.collect_set("code").alias("codes"))
    history = Window.partitionBy("patient_id").orderBy("period")
    pause = F.col("first") - F.lag("last").over(history) - covered
    starts = F.coalesce(F.col("pause") > pause_days * DAY, F.lit(True)).cast("int")
    periods = periods.withColumn("pause", pause).withColumn("starts", starts).withColumn("episode", F.sum("starts").over(history).cast("int"))
    paused = (F.col("starts") == 0) & (F.col("pause") > 0)
    return periods.groupBy("patient_id", "episode").agg(
        F.timestamp_micros(F.min("first")).alias("start_ts"), F.timestamp_micros(F.max("last") + covered).alias("end_ts"),
        F.sum("n").alias("n_orders"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes"),
        F.count_if(paused).alias("n_pauses"), (F.coalesce(F.sum(F.when(paused, F.col("pause"))), F.lit(0)) / F.lit(float(DAY))).alias("pause_days"))


def lab_readings(latest: DataFrame) -> DataFrame:
    """Numeric observations (patient_id, observation_id, observation_text, value_unit, t, value)."""
    r = F.col("r")
    return latest.filter(F.col("resource_type") == "Observation").select(
        ref_id(r["subject"]["reference"]).alias("patient_id"), F.col("resource_id").alias("observation_id"),
        F.lower(F.trim(r["code"]["text"])).alias("observation_text"), r["valueQuantity"]["unit"].alias("value_unit"),
        parse_instant(r["effectiveDateTime"]).alias("t"), r["valueQuantity"]["value"].try_cast("double").alias("value"),
    ).dropna(subset=["patient_id", "observation_id", "observation_text", "t", "value"])


def treatment_labs(episodes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per episode and kind of reading: the last value before it, and extremes and last value during it."""
    spans = episodes.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("episode", "start_ts", "end_ts"))).alias("spans"))
    # Readings after the k-th start and up to its end are part (k, false), later ones (k, true).
    begun = F.size(F.filter("spans", lambda s: s["start_ts"] < F.col("t")))
    placed = readings.join(spans, "patient_id").withColumn("k", begun) \
        .withColumn("after", (F.col("k") == 0) | (F.col("t") > F.get("spans", F.col("k") - 1)["end_ts"]))
    kind = ("patient_id", "observation_text", "value_unit")
    parts = placed.groupBy(*kind, "k", "after").agg(
        F.count("*").alias("n"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.max_by("value", F.struct("t", "observation_id")).alias("last"))
    parts = parts.groupBy(*kind).agg(F.array_sort(F.collect_list(F.struct("k", "after", "n", "lowest", "highest", "last"))).alias("parts"))
    rows = parts.join(episodes.select("patient_id", "episode"), "patient_id")

    def last_of(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.element_at(found, -1))

    before = last_of(F.filter("parts", lambda p: p["k"] < F.col("episode")))
    during = last_of(F.filter("parts", lambda p: (p["k"] == F.col("episode")) & ~p["after"]))
    return rows.withColumns({"before": before, "during": during}).filter("before is not null or during is not null").select(
        "patient_id", "episode", "observation_text", "value_unit", F.col("before.last").alias("baseline"),
        F.coalesce("during.n", F.lit(0)).cast("long").alias("n_values"), "during.lowest", "during.highest",
        F.col("during.last").alias("last_value"), (F.col("during.last") - F.col("before.last")).alias("change"))


def treatment_comparison(stays: DataFrame, events: DataFrame, records: DataFrame) -> DataFrame:
    """Readmissions after hospital stays with each drug against those after all other stays.

    ``stays`` come from :func:`clinlake.operators.analytics.readmitted_stays`.  The risk ratio is that
    of Mantel and Haenszel over strata of equal age group and gender, null when its divisor is 0.
    Controls are what the treated stays leave of each stratum, so they are counted once for all drugs.
    """
    stratum = F.struct("age_group", "gender").alias("stratum")
    stays = stays.join(records.select("patient_id", stratum), "patient_id").select("encounter_id", "stratum", F.col("readmitted").cast("long").alias("hit"))
    given = events.filter("kind = 'medication' and encounter_id is not null").select("encounter_id", F.col("code").alias("medication_code")).distinct()
    treated = stays.join(given, "encounter_id").groupBy("medication_code", "stratum").agg(F.count("*").alias("n"), F.sum("hit").alias("a"))
    strata = stays.groupBy("stratum").agg(F.count("*").alias("t"), F.sum("hit").alias("hits"))  # a row per age group and gender
    whole = strata.agg(F.sum("t").alias("all_stays"), F.sum("hits").alias("all_hits"))
    matched = treated.join(strata, treated["stratum"].eqNullSafe(strata["stratum"]))
    with_drug, without = F.sum(F.col("a") * (F.col("t") - F.col("n")) / F.col("t")), F.sum((F.col("hits") - F.col("a")) * F.col("n") / F.col("t"))
    return matched.groupBy("medication_code").agg(
        F.sum("n").alias("n_treated"), F.sum("a").alias("readmitted_treated"), with_drug.alias("x"), without.alias("y"),
    ).join(F.broadcast(whole)).select(
        "medication_code", "n_treated", (F.col("all_stays") - F.col("n_treated")).alias("n_control"), "readmitted_treated",
        (F.col("all_hits") - F.col("readmitted_treated")).alias("readmitted_control"),
        F.when(F.col("y") > 0, F.col("x") / F.col("y")).alias("risk_ratio"))


# Reference SQL (DuckDB dialect) over ``enc_latest``, ``records`` and ``coded_events``: every stay is
# compared with every other stay of its patient, and every drug's strata are counted on their own.
TREATMENT_COMPARISON_SELECT = """
, stays AS (
  SELECT a.encounter_id, r.age_group, r.gender, EXISTS (
    SELECT 1 FROM imp b WHERE b.patient_id = a.patient_id AND b.encounter_id IS DISTINCT FROM a.encounter_id
      AND b.period_start > a.period_end AND b.period_start <= a.period_end + INTERVAL 30 DAYS) AS hit
  FROM imp a JOIN records r ON r.patient_id = a.patient_id WHERE a.period_end IS NOT NULL
),
given AS (SELECT DISTINCT code, encounter_id FROM coded_events WHERE kind = 'medication'),
marked AS (
  SELECT c.code, s.*, g.code IS NOT NULL AS treated
  FROM (SELECT DISTINCT code FROM given SEMI JOIN stays USING (encounter_id)) c CROSS JOIN stays s
  LEFT JOIN given g ON g.code = c.code AND g.encounter_id = s.encounter_id
),
strata AS (
  SELECT code, count(*) AS t, count(*) FILTER (WHERE treated) AS n, count(*) FILTER (WHERE treated AND hit) AS a,
         count(*) FILTER (WHERE NOT treated) AS m, count(*) FILTER (WHERE NOT treated AND hit) AS b
  FROM marked GROUP BY code, age_group, gender
)
SELECT code AS medication_code, sum(n) AS n_treated, sum(m) AS n_control, sum(a) AS readmitted_treated,
       sum(b) AS readmitted_control, CASE WHEN sum(b * n / t) > 0 THEN sum(a * m / t) / sum(b * n / t) END AS risk_ratio
FROM strata GROUP BY code"""
