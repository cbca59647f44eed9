"""Per-patient profiles over the visible warehouse: encounters by class and a lab panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encounter_summary(encounters: DataFrame) -> DataFrame:
    """How many encounters of each class a patient had, how long and when.

    Repeated rows of an encounter count once, from their earliest start to their latest end.  Only
    encounters with both times, in order, count as stays and have a length.
    """
    one = (encounters.filter("patient_id is not null and encounter_id is not null")
           .groupBy("patient_id", "class_code", "encounter_id")
           .agg(F.min("period_start").alias("start"), F.max("period_end").alias("end")))
    hours = F.when(F.col("end") >= F.col("start"), (F.unix_micros("end") - F.unix_micros("start")) / 3.6e9)
    return one.withColumn("hours", hours).groupBy("patient_id", "class_code").agg(
        F.count("*").alias("n_encounters"), F.count("hours").alias("n_stays"), F.sum("hours").alias("total_hours"),
        F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"),
        F.min("start").alias("first_start"), F.max("start").alias("last_start"))


def observation_latest(observations: DataFrame) -> DataFrame:
    """The latest value of every kind of observation of a patient.

    A kind is the observation's text in lower case without surrounding spaces.  Rows without a value
    are passed over, and undated ones count only when no other is dated.
    """
    newest = F.max(F.struct("effective_date", "observation_id", "value", "value_unit")).alias("o")
    return (observations.filter("patient_id is not null and observation_text is not null and value is not null")
            .groupBy("patient_id", F.lower(F.trim("observation_text")).alias("observation_text")).agg(newest)
            .select("patient_id", "observation_text", "o.value", "o.value_unit", "o.effective_date", "o.observation_id"))


# Reference SQL (DuckDB) over a subquery of the visible rows.
def encounter_summary_sql(rows: str) -> str:
    return f"""
WITH one AS (SELECT patient_id, class_code, encounter_id, min(period_start) AS s, max(period_end) AS e
             FROM ({rows}) WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL GROUP BY ALL),
     timed AS (SELECT *, CASE WHEN e >= s THEN (epoch_us(e) - epoch_us(s)) / 3.6e9 END AS h FROM one)
SELECT patient_id, class_code, count(*) AS n_encounters, count(h) AS n_stays, sum(h) AS total_hours,
       avg(h) AS mean_hours, max(h) AS max_hours, min(s) AS first_start, max(s) AS last_start
FROM timed GROUP BY patient_id, class_code"""


def observation_latest_sql(rows: str) -> str:
    return f"""
SELECT patient_id, lower(trim(observation_text, ' ')) AS kind, value, value_unit, effective_date, observation_id
FROM ({rows}) WHERE patient_id IS NOT NULL AND observation_text IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, kind ORDER BY effective_date DESC NULLS LAST,
    observation_id DESC NULLS LAST, value DESC, value_unit DESC NULLS LAST) = 1"""
