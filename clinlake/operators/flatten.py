"""Flatten FHIR resources into the five warehouse layouts.

Input is the output of :func:`clinlake.sources.bundles.bundle_resources`
(``file_path, entry_index, resource_type, resource_id, resource_json``).  Each
flattener keeps only its resource type, parses the raw JSON with a schema that
names just the fields it needs (so the JSON reader skips the rest), and
projects the stored columns.  Missing fields and empty arrays give null; text
is kept as written.  One output row per resource: a re-uploaded file repeats
its rows with another ``file_source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.parsing import first_of, parse_calendar_date, parse_instant, ref_id
from clinlake.spec import TABLES, table_spec

REFERENCE = "struct<reference: string>"
CODING = "array<struct<system: string, code: string>>"

PATIENT_FIELDS = (
    "id string, identifier array<struct<value: string>>, "
    "name array<struct<family: string, given: array<string>>>, gender string, "
    "birthDate string, deceasedDateTime string, "
    "address array<struct<city: string, state: string, postalCode: string>>, "
    "maritalStatus struct<text: string>"
)
ENCOUNTER_FIELDS = (
    f"id string, status string, class struct<code: string>, subject {REFERENCE}, "
    "period struct<start: string, end: string>"
)
CONDITION_FIELDS = (
    f"id string, clinicalStatus struct<coding: array<struct<code: string>>>, "
    f"code struct<text: string, coding: {CODING}>, subject {REFERENCE}, encounter {REFERENCE}, "
    "onsetDateTime string"
)
OBSERVATION_FIELDS = (
    f"id string, code struct<text: string>, subject {REFERENCE}, encounter {REFERENCE}, "
    "effectiveDateTime string, valueQuantity struct<value: string, unit: string>, "
    "valueCodeableConcept struct<coding: array<struct<code: string>>>"
)
PROCEDURE_FIELDS = (
    f"id string, code struct<text: string, coding: {CODING}>, subject {REFERENCE}, "
    f"encounter {REFERENCE}, performedPeriod struct<start: string, end: string>"
)
MEDICATION_FIELDS = (
    f"id string, medicationCodeableConcept struct<text: string, coding: {CODING}>, "
    f"subject {REFERENCE}, encounter {REFERENCE}, authoredOn string"
)


def _typed(resources: DataFrame, resource_type: str, fields: str, *carry: str) -> DataFrame:
    """Resources of one type with their JSON parsed into struct column ``r``."""
    return resources.filter(F.col("resource_type") == resource_type).select(
        F.col("file_path").alias("file_source"), *carry,
        F.from_json("resource_json", fields).alias("r"),
    )


def flatten_patients(resources: DataFrame) -> DataFrame:
    r = F.col("r")
    first_name = first_of(r["name"])
    first_address = first_of(r["address"])
    return _typed(resources, "Patient", PATIENT_FIELDS).select(
        r["id"].alias("patient_id"),
        parse_calendar_date(r["birthDate"]).alias("birth_date"),
        parse_calendar_date(r["deceasedDateTime"]).alias("death_date"),
        first_of(first_name["given"]).alias("first_name"),
        first_name["family"].alias("last_name"),
        r["gender"].alias("gender"),
        first_address["city"].alias("address_city"),
        first_address["state"].alias("address_state"),
        first_address["postalCode"].alias("address_zip"),
        r["maritalStatus"]["text"].alias("marital_status"),
        first_of(r["identifier"])["value"].alias("mrn"),
        "file_source",
    )


def flatten_encounters(resources: DataFrame) -> DataFrame:
    r = F.col("r")
    return _typed(resources, "Encounter", ENCOUNTER_FIELDS).select(
        r["id"].alias("encounter_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        r["status"].alias("status"),
        r["class"]["code"].alias("class_code"),
        F.lit(None).cast("string").alias("class_display"),
        parse_instant(r["period"]["start"]).alias("period_start"),
        parse_instant(r["period"]["end"]).alias("period_end"),
        "file_source",
    )


def flatten_conditions(resources: DataFrame) -> DataFrame:
    r = F.col("r")
    return _typed(resources, "Condition", CONDITION_FIELDS).select(
        r["id"].alias("condition_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        first_of(r["clinicalStatus"]["coding"])["code"].alias("clinical_status"),
        r["code"]["text"].alias("condition_text"),
        "file_source",
    )


def flatten_observations(resources: DataFrame) -> DataFrame:
    """Numeric values keep their JSON text (``120`` stays ``'120'``); a quantity
    wins over a coded value."""
    r = F.col("r")
    return _typed(resources, "Observation", OBSERVATION_FIELDS).select(
        r["id"].alias("observation_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        r["code"]["text"].alias("observation_text"),
        F.coalesce(r["valueQuantity"]["value"],
                   first_of(r["valueCodeableConcept"]["coding"])["code"]).alias("value"),
        r["valueQuantity"]["unit"].alias("value_unit"),
        parse_instant(r["effectiveDateTime"]).alias("effective_date"),
        "file_source",
    )


def flatten_procedures(resources: DataFrame) -> DataFrame:
    r = F.col("r")
    return _typed(resources, "Procedure", PROCEDURE_FIELDS).select(
        r["id"].alias("procedure_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        r["code"]["text"].alias("procedure_text"),
        parse_instant(r["performedPeriod"]["start"]).alias("procedure_date"),
        "file_source",
    )


FLATTENERS = {
    "patients": flatten_patients,
    "encounters": flatten_encounters,
    "conditions": flatten_conditions,
    "observations": flatten_observations,
    "procedures": flatten_procedures,
}


def flatten_table(resources: DataFrame, table_name: str) -> DataFrame:
    """Flatten the resources routed to ``table_name`` into its stored layout."""
    spec = table_spec(table_name)
    return FLATTENERS[spec.name](resources).select(
        *[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def resource_routing(resources: DataFrame) -> DataFrame:
    """Resources per type and the warehouse table each type is loaded into.

    Types without a table (Organization, Claim, ...) are listed with a null
    table and are not loaded.  Matching is exact and case-sensitive.
    """
    counts = resources.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n_resources"))
    route = F.lit(None).cast("string")
    for spec in reversed(TABLES):
        route = F.when(F.col("resource_type") == spec.resource_type, F.lit(spec.name)).otherwise(route)
    return counts.select("resource_type", route.alias("table_name"), "n_resources")


__all__ = ["FLATTENERS", "flatten_table", "resource_routing"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing-zone table ``bundles``.

# Resources of every readable bundle, one row per entry.
RESOURCES_CTE = r"""
resources AS (
  SELECT file_path, arrived_at, CAST(entry_index AS INTEGER) AS entry_index,
         json_extract(entry, '$.resource') AS res
  FROM (
    SELECT file_path, arrived_at,
           unnest(json_extract(content, '$.entry[*]')) AS entry,
           generate_subscripts(json_extract(content, '$.entry[*]'), 1) - 1 AS entry_index
    FROM bundles
    WHERE CASE WHEN json_valid(content)
               THEN json_type(content) = 'OBJECT' AND coalesce(json_type(content, '$.entry') = 'ARRAY', false)
               ELSE false END
  )
)"""


def sql_text(path: str) -> str:
    return f"json_extract_string(res, '{path}')"


def sql_ref(path: str) -> str:
    v = sql_text(path)
    return f"CASE WHEN starts_with({v}, 'urn:uuid:') THEN substr({v}, 10) END"


def sql_date(path: str) -> str:
    return sql_date_of(sql_text(path))


def sql_date_of(v: str) -> str:
    return (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}') THEN try_cast({v} || '-01-01' AS DATE) "
            f"WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}') THEN try_cast({v} || '-01' AS DATE) "
            f"WHEN regexp_matches({v}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?$') THEN try_cast(substr({v}, 1, 10) AS DATE) END")


def sql_instant(path: str) -> str:
    return sql_instant_of(sql_text(path))


def sql_instant_of(v: str) -> str:
    return (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}') THEN try_cast({v} || '-01-01' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}') THEN try_cast({v} || '-01' AS TIMESTAMPTZ) "
            f"ELSE try_cast({v} AS TIMESTAMPTZ) END")


def _of_type(resource_type: str, select: str) -> str:
    return (f"WITH {RESOURCES_CTE} SELECT {select} FROM resources "
            f"WHERE json_extract_string(res, '$.resourceType') = '{resource_type}'")


RESOURCE_ROUTING_SQL = f"""
WITH {RESOURCES_CTE}
SELECT json_extract_string(res, '$.resourceType') AS resource_type,
       CASE json_extract_string(res, '$.resourceType')
         WHEN 'Patient' THEN 'patients' WHEN 'Encounter' THEN 'encounters'
         WHEN 'Condition' THEN 'conditions' WHEN 'Observation' THEN 'observations'
         WHEN 'Procedure' THEN 'procedures' END AS table_name,
       count(*) AS n_resources
FROM resources GROUP BY 1, 2
"""

UNREADABLE_BUNDLES_SQL = """
SELECT file_path, landing_date, arrived_at FROM bundles
WHERE NOT CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END
"""

FLATTEN_PATIENTS_SQL = _of_type("Patient", ", ".join([
    f"{sql_text('$.id')} AS patient_id", f"{sql_date('$.birthDate')} AS birth_date",
    f"{sql_date('$.deceasedDateTime')} AS death_date", f"{sql_text('$.name[0].given[0]')} AS first_name",
    f"{sql_text('$.name[0].family')} AS last_name", f"{sql_text('$.gender')} AS gender",
    f"{sql_text('$.address[0].city')} AS address_city", f"{sql_text('$.address[0].state')} AS address_state",
    f"{sql_text('$.address[0].postalCode')} AS address_zip", f"{sql_text('$.maritalStatus.text')} AS marital_status",
    f"{sql_text('$.identifier[0].value')} AS mrn", "file_path AS file_source"]))

FLATTEN_ENCOUNTERS_SQL = _of_type("Encounter", ", ".join([
    f"{sql_text('$.id')} AS encounter_id", f"{sql_ref('$.subject.reference')} AS patient_id",
    f"{sql_text('$.status')} AS status", f"{sql_text('$.class.code')} AS class_code",
    "CAST(NULL AS VARCHAR) AS class_display", f"{sql_instant('$.period.start')} AS period_start",
    f"{sql_instant('$.period.end')} AS period_end", "file_path AS file_source"]))

FLATTEN_CONDITIONS_SQL = _of_type("Condition", ", ".join([
    f"{sql_text('$.id')} AS condition_id", f"{sql_ref('$.subject.reference')} AS patient_id",
    f"{sql_ref('$.encounter.reference')} AS encounter_id",
    f"{sql_text('$.clinicalStatus.coding[0].code')} AS clinical_status",
    f"{sql_text('$.code.text')} AS condition_text", "file_path AS file_source"]))

FLATTEN_OBSERVATIONS_SQL = _of_type("Observation", ", ".join([
    f"{sql_text('$.id')} AS observation_id", f"{sql_ref('$.subject.reference')} AS patient_id",
    f"{sql_ref('$.encounter.reference')} AS encounter_id", f"{sql_text('$.code.text')} AS observation_text",
    f"coalesce({sql_text('$.valueQuantity.value')}, {sql_text('$.valueCodeableConcept.coding[0].code')}) AS value",
    f"{sql_text('$.valueQuantity.unit')} AS value_unit", f"{sql_instant('$.effectiveDateTime')} AS effective_date",
    "file_path AS file_source"]))

FLATTEN_PROCEDURES_SQL = _of_type("Procedure", ", ".join([
    f"{sql_text('$.id')} AS procedure_id", f"{sql_ref('$.subject.reference')} AS patient_id",
    f"{sql_text('$.code.text')} AS procedure_text", f"{sql_instant('$.performedPeriod.start')} AS procedure_date",
    "file_path AS file_source"]))

FLATTEN_SQL = {
    "patients": FLATTEN_PATIENTS_SQL, "encounters": FLATTEN_ENCOUNTERS_SQL, "conditions": FLATTEN_CONDITIONS_SQL,
    "observations": FLATTEN_OBSERVATIONS_SQL, "procedures": FLATTEN_PROCEDURES_SQL,
}
