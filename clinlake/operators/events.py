"""Per-patient clinical records derived from landed bundles.

* :func:`latest_resources` keeps one copy of every resource id (the copy from
  the latest-arrived file, ties to the larger path), parsed with one schema
  covering the clinical fields the analyses use.  The choice is a ``max_by``
  aggregate, which Spark combines map-side, so a patient or resource id that
  dominates the data never lands whole in one task.
* :func:`coded_events` puts diagnosis, procedure and medication codes on one
  timeline.
* :func:`analysis_records` builds one record per patient: age group, gender,
  latest systolic pressure and latest diagnosis, medication and procedure code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.parsing import first_of, parse_calendar_date, parse_instant, ref_id

REFERENCE = "struct<reference: string>"
CODEABLE = "struct<text: string, coding: array<struct<system: string, code: string>>>"

# Fields of Patient, Encounter, Observation, Condition, Procedure and
# MedicationRequest that the analyses read.  None of them changes shape between
# these types, so one schema parses all six.
CLINICAL_FIELDS = (
    f"id string, gender string, birthDate string, subject {REFERENCE}, encounter {REFERENCE}, "
    f"code {CODEABLE}, medicationCodeableConcept {CODEABLE}, onsetDateTime string, "
    "performedPeriod struct<start: string>, authoredOn string, effectiveDateTime string, "
    "valueQuantity struct<value: string, unit: string>, period struct<start: string, end: string>, "
    "class struct<code: string>, address array<struct<city: string>>, maritalStatus struct<text: string>"
)
CLINICAL_TYPES = ("Patient", "Encounter", "Observation", "Condition", "Procedure", "MedicationRequest")

EVENT_KINDS = {"Condition": "diagnosis", "Procedure": "procedure", "MedicationRequest": "medication"}
EVENT_COLUMNS = ("patient_id", "encounter_id", "event_id", "kind", "system", "code", "ts")

AGE_GROUPS = ((0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"),
              (65, 79, "65-79"), (80, None, "80+"))
SYSTOLIC_TEXT = "systolic blood pressure"
DEFAULT_AS_OF = "2026-02-01"


def latest_resources(resources: DataFrame, types: tuple[str, ...] = CLINICAL_TYPES) -> DataFrame:
    """One row per (resource_type, resource_id): the latest-arrived copy, parsed.

    ``resources`` must carry ``arrived_at`` (see
    :func:`clinlake.sources.bundles.bundle_resources_with`).
    """
    parsed = resources.filter(F.col("resource_type").isin(list(types))).select(
        "resource_type", "resource_id",
        F.struct(F.col("arrived_at"), F.col("file_path")).alias("_order"),
        F.from_json("resource_json", CLINICAL_FIELDS).alias("r"),
    )
    return parsed.groupBy("resource_type", "resource_id").agg(
        F.max_by("r", "_order").alias("r"))


def _event_code(r: Column) -> Column:
    coding = F.when(F.col("resource_type") == "MedicationRequest", r["medicationCodeableConcept"]["coding"]) \
        .otherwise(r["code"]["coding"])
    return first_of(coding)


def coded_events(latest: DataFrame) -> DataFrame:
    """Diagnosis, procedure and medication codes of all patients on one timeline.

    ``ts`` is the onset, performed start or authored time; when missing, the
    start of the referenced encounter.  Rows without a patient or code are
    dropped.  Only events lacking a time join the encounters.
    """
    r = F.col("r")
    kind = F.create_map(*[F.lit(x) for kv in EVENT_KINDS.items() for x in kv])[F.col("resource_type")]
    own_ts = F.when(F.col("resource_type") == "Condition", r["onsetDateTime"]) \
        .when(F.col("resource_type") == "Procedure", r["performedPeriod"]["start"]) \
        .otherwise(r["authoredOn"])
    coding = _event_code(r)
    events = latest.filter(F.col("resource_type").isin(list(EVENT_KINDS))).select(
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        F.col("resource_id").alias("event_id"),
        kind.alias("kind"),
        coding["system"].alias("system"),
        coding["code"].alias("code"),
        parse_instant(own_ts).alias("ts"),
    ).filter(F.col("patient_id").isNotNull() & F.col("code").isNotNull())

    encounter_start = latest.filter(F.col("resource_type") == "Encounter").select(
        F.col("resource_id").alias("encounter_id"),
        parse_instant(r["period"]["start"]).alias("encounter_start"),
    )
    timed = events.filter(F.col("ts").isNotNull())
    untimed = events.filter(F.col("ts").isNull()).join(encounter_start, "encounter_id", "left") \
        .withColumn("ts", F.col("encounter_start"))
    return timed.select(*EVENT_COLUMNS).unionByName(untimed.select(*EVENT_COLUMNS))


def age_in_years(birth: Column, as_of: str) -> Column:
    """Whole years from ``birth`` to ``as_of``; null when unknown or negative."""
    ref = dt.date.fromisoformat(as_of)
    years = F.lit(ref.year) - F.year(birth) - F.when(
        (F.month(birth) > ref.month) | ((F.month(birth) == ref.month) & (F.dayofmonth(birth) > ref.day)), 1
    ).otherwise(0)
    return F.when(years >= 0, years)


def age_group(age: Column) -> Column:
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(AGE_GROUPS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def latest_patients(latest: DataFrame) -> DataFrame:
    r = F.col("r")
    return latest.filter(F.col("resource_type") == "Patient").select(
        F.col("resource_id").alias("patient_id"),
        parse_calendar_date(r["birthDate"]).alias("birth_date"),
        r["gender"].alias("gender"),
        first_of(r["address"])["city"].alias("address_city"),
        r["maritalStatus"]["text"].alias("marital_status"),
    ).filter(F.col("patient_id").isNotNull())


def latest_systolic(latest: DataFrame, as_of: str = DEFAULT_AS_OF, by_year: bool = False) -> DataFrame:
    """Per patient, the value of the latest systolic-pressure observation up to ``as_of``.

    With ``by_year``, per patient and calendar ``year`` of the observations.
    """
    r = F.col("r")
    limit = F.lit(as_of).cast("timestamp")
    obs = latest.filter(F.col("resource_type") == "Observation").select(
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        F.col("resource_id").alias("observation_id"),
        F.lower(F.trim(r["code"]["text"])).alias("text"),
        parse_instant(r["effectiveDateTime"]).alias("t"),
        r["valueQuantity"]["value"].try_cast("double").alias("v"),
    ).filter((F.col("text") == SYSTOLIC_TEXT) & (F.col("t") <= limit) & F.col("patient_id").isNotNull())
    return obs.groupBy("patient_id", *([F.year("t").alias("year")] if by_year else [])).agg(
        F.max_by("v", F.struct("t", "observation_id")).alias("systolic_bp"))


def latest_codes(events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per patient, the code of the latest diagnosis, medication and procedure up to ``as_of``."""
    limit = F.lit(as_of).cast("timestamp")
    timed = events.filter(F.col("ts") <= limit)

    def last(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.struct("ts", "event_id", "code")))["code"]

    return timed.groupBy("patient_id").agg(
        last("diagnosis").alias("primary_diagnosis_code"),
        last("medication").alias("medication_code"),
        last("procedure").alias("procedure_code"),
    )


ANALYSIS_COLUMNS = ("patient_id", "age_group", "gender", "systolic_bp",
                    "primary_diagnosis_code", "medication_code", "procedure_code")


def analysis_records(latest: DataFrame, events: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One analysis record per patient (latest Patient copy)."""
    events = coded_events(latest) if events is None else events
    people = latest_patients(latest)
    out = people.join(latest_systolic(latest, as_of), "patient_id", "left") \
        .join(latest_codes(events, as_of), "patient_id", "left")
    return out.select(
        "patient_id",
        age_group(age_in_years(F.col("birth_date"), as_of)).alias("age_group"),
        "gender", "systolic_bp", "primary_diagnosis_code", "medication_code", "procedure_code",
    )


def warehouse_records(tables: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One analysis record per patient from rows of the five warehouse tables.

    The tables hold texts instead of codes: ``condition_text`` is that of the latest
    condition, dated by its encounter, and ``procedure_text`` that of the latest procedure.
    Of rows that repeat an id, the one of the last source file counts.
    """
    limit = F.lit(as_of).cast("timestamp")

    def last(rows: DataFrame, time: str, row_id: str, value: Column, name: str) -> DataFrame:
        newest = F.max(F.struct(F.col(time), F.col(row_id), F.col("file_source"), value.alias("value")))["value"]
        return rows.filter((F.col(time) <= limit) & F.col("patient_id").isNotNull()).groupBy("patient_id").agg(newest.alias(name))

    people = tables["patients"].filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max(F.struct("file_source", "birth_date", "gender")).alias("p"))
    starts = tables["encounters"].groupBy("encounter_id").agg(
        F.max(F.struct("file_source", "period_start"))["period_start"].alias("started"))
    systolic = tables["observations"].filter(F.lower(F.trim("observation_text")) == SYSTOLIC_TEXT)
    out = people.join(last(systolic, "effective_date", "observation_id", F.col("value").try_cast("double"), "systolic_bp"), "patient_id", "left") \
        .join(last(tables["conditions"].join(starts, "encounter_id"), "started", "condition_id", F.col("condition_text"), "condition_text"), "patient_id", "left") \
        .join(last(tables["procedures"], "procedure_date", "procedure_id", F.col("procedure_text"), "procedure_text"), "patient_id", "left")
    return out.select("patient_id", age_group(age_in_years(F.col("p.birth_date"), as_of)).alias("age_group"),
                      F.col("p.gender").alias("gender"), "systolic_bp", "condition_text", "procedure_text")


def with_age_years(latest: DataFrame, records: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``records`` plus ``age_years``, whole years from birth to ``as_of``."""
    ages = latest_patients(latest).select("patient_id", age_in_years(F.col("birth_date"), as_of).alias("age_years"))
    return records.join(ages, "patient_id", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing-zone table ``bundles``.
def _sql_blocks(as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    from clinlake.operators.flatten import RESOURCES_CTE, sql_date, sql_instant, sql_instant_of, sql_ref

    types = ", ".join(f"'{t}'" for t in CLINICAL_TYPES)
    latest = f"""
latest AS (
  SELECT resource_type, resource_id, arg_max(res, (arrived_at, file_path)) AS res
  FROM (SELECT json_extract_string(res, '$.resourceType') AS resource_type,
               json_extract_string(res, '$.id') AS resource_id, res, arrived_at, file_path FROM resources)
  WHERE resource_type IN ({types})
  GROUP BY resource_type, resource_id
)"""
    own_ts = sql_instant_of(
        "CASE resource_type WHEN 'Condition' THEN json_extract_string(res, '$.onsetDateTime') "
        "WHEN 'Procedure' THEN json_extract_string(res, '$.performedPeriod.start') "
        "ELSE json_extract_string(res, '$.authoredOn') END")
    coding = ("CASE WHEN resource_type = 'MedicationRequest' THEN json_extract_string(res, '$.medicationCodeableConcept.coding[0].{f}') "
              "ELSE json_extract_string(res, '$.code.coding[0].{f}') END")
    events = f"""
ev AS (
  SELECT {sql_ref('$.subject.reference')} AS patient_id, {sql_ref('$.encounter.reference')} AS encounter_id,
         resource_id AS event_id,
         CASE resource_type WHEN 'Condition' THEN 'diagnosis' WHEN 'Procedure' THEN 'procedure' ELSE 'medication' END AS kind,
         {coding.format(f='system')} AS system, {coding.format(f='code')} AS code, {own_ts} AS own_ts
  FROM latest WHERE resource_type IN ('Condition', 'Procedure', 'MedicationRequest')
),
enc AS (SELECT resource_id AS encounter_id, {sql_instant('$.period.start')} AS start FROM latest WHERE resource_type = 'Encounter'),
coded_events AS (
  SELECT ev.patient_id, ev.encounter_id, ev.event_id, ev.kind, ev.system, ev.code,
         CASE WHEN ev.own_ts IS NOT NULL THEN ev.own_ts ELSE enc.start END AS ts
  FROM ev LEFT JOIN enc ON ev.own_ts IS NULL AND enc.encounter_id = ev.encounter_id
  WHERE ev.patient_id IS NOT NULL AND ev.code IS NOT NULL
)"""
    y, m, d = (int(x) for x in as_of.split("-"))
    groups = " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{label}'" if hi is not None else f"WHEN age >= {lo} THEN '{label}'"
                      for lo, hi, label in AGE_GROUPS)
    records = f"""
pat AS (
  SELECT patient_id, gender,
         CASE WHEN birth IS NOT NULL AND {y} - year(birth) - CASE WHEN month(birth) > {m} OR (month(birth) = {m} AND day(birth) > {d}) THEN 1 ELSE 0 END >= 0
              THEN {y} - year(birth) - CASE WHEN month(birth) > {m} OR (month(birth) = {m} AND day(birth) > {d}) THEN 1 ELSE 0 END END AS age
  FROM (SELECT resource_id AS patient_id, {sql_date('$.birthDate')} AS birth, json_extract_string(res, '$.gender') AS gender
        FROM latest WHERE resource_type = 'Patient' AND resource_id IS NOT NULL)
),
obs AS (
  SELECT {sql_ref('$.subject.reference')} AS patient_id, resource_id AS observation_id,
         lower(trim(json_extract_string(res, '$.code.text'))) AS text, {sql_instant('$.effectiveDateTime')} AS t,
         try_cast(json_extract_string(res, '$.valueQuantity.value') AS DOUBLE) AS v
  FROM latest WHERE resource_type = 'Observation'
),
sbp AS (
  SELECT patient_id, arg_max_null(v, (t, observation_id)) AS systolic_bp FROM obs
  WHERE text = '{SYSTOLIC_TEXT}' AND t <= TIMESTAMPTZ '{as_of}' AND patient_id IS NOT NULL GROUP BY patient_id
),
codes AS (
  SELECT patient_id,
         arg_max(code, (ts, event_id)) FILTER (WHERE kind = 'diagnosis') AS primary_diagnosis_code,
         arg_max(code, (ts, event_id)) FILTER (WHERE kind = 'medication') AS medication_code,
         arg_max(code, (ts, event_id)) FILTER (WHERE kind = 'procedure') AS procedure_code
  FROM coded_events WHERE ts <= TIMESTAMPTZ '{as_of}' GROUP BY patient_id
),
records AS (
  SELECT pat.patient_id, CASE {groups} END AS age_group, pat.gender, sbp.systolic_bp,
         codes.primary_diagnosis_code, codes.medication_code, codes.procedure_code
  FROM pat LEFT JOIN sbp USING (patient_id) LEFT JOIN codes USING (patient_id)
)"""
    return {"resources": RESOURCES_CTE, "latest": latest, "events": events, "records": records}


def with_clauses(*names: str) -> str:
    """``WITH`` prefix holding the named reference-SQL blocks (in dependency order)."""
    blocks = _sql_blocks()
    order = ["resources", "latest", "events", "records"]
    need = set(names)
    if "records" in need:
        need |= {"events"}
    if need & {"events", "records"}:
        need |= {"latest"}
    need |= {"resources"}
    return "WITH " + ",\n".join(blocks[n].strip() for n in order if n in need)


CODED_EVENTS_SQL = with_clauses("events") + "\nSELECT * FROM coded_events"
ANALYSIS_RECORDS_SQL = with_clauses("records") + "\nSELECT * FROM records"
