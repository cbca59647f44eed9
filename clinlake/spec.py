"""One specification per warehouse table.

Each entry names the resource type routed to the table, the stored columns and
their types (in table order), and the table's data-quality suite.  The
flattening, routing, table creation and validation code all read this module,
so adding a resource type means adding one entry here and one flatten function.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class Check:
    """One expectation: ``not_null``, ``in_set`` (values) or ``length`` (lo, hi)."""

    kind: str
    column: str
    values: tuple[str, ...] = ()
    min_length: int | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    resource_type: str
    columns: tuple[tuple[str, str], ...]
    suite: tuple[Check, ...] = field(default_factory=tuple)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


# Allowed administrative genders.
GENDERS = ("male", "female", "other", "unknown")

PATIENTS = TableSpec(
    "patients", "Patient",
    (("patient_id", "string"), ("birth_date", "date"), ("death_date", "date"),
     ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
     ("address_city", "string"), ("address_state", "string"), ("address_zip", "string"),
     ("marital_status", "string"), ("mrn", "string"), ("file_source", "string")),
    (Check("not_null", "patient_id"), Check("not_null", "birth_date"),
     Check("in_set", "gender", values=GENDERS),
     Check("length", "patient_id", min_length=36, max_length=36)),
)
ENCOUNTERS = TableSpec(
    "encounters", "Encounter",
    (("encounter_id", "string"), ("patient_id", "string"), ("status", "string"),
     ("class_code", "string"), ("class_display", "string"), ("period_start", "timestamp"),
     ("period_end", "timestamp"), ("file_source", "string")),
    (Check("not_null", "encounter_id"), Check("not_null", "patient_id"),
     Check("not_null", "period_start")),
)
CONDITIONS = TableSpec(
    "conditions", "Condition",
    (("condition_id", "string"), ("patient_id", "string"), ("encounter_id", "string"),
     ("clinical_status", "string"), ("condition_text", "string"), ("file_source", "string")),
    (Check("not_null", "condition_id"), Check("not_null", "patient_id"),
     Check("not_null", "condition_text")),
)
OBSERVATIONS = TableSpec(
    "observations", "Observation",
    (("observation_id", "string"), ("patient_id", "string"), ("encounter_id", "string"),
     ("observation_text", "string"), ("value", "string"), ("value_unit", "string"),
     ("effective_date", "timestamp"), ("file_source", "string")),
    (Check("not_null", "observation_id"), Check("not_null", "patient_id"),
     Check("not_null", "observation_text")),
)
PROCEDURES = TableSpec(
    "procedures", "Procedure",
    (("procedure_id", "string"), ("patient_id", "string"), ("procedure_text", "string"),
     ("procedure_date", "timestamp"), ("file_source", "string")),
    (Check("not_null", "procedure_id"), Check("not_null", "patient_id"),
     Check("not_null", "procedure_text")),
)

# Load order of the daily ingest.
TABLES: tuple[TableSpec, ...] = (PATIENTS, ENCOUNTERS, CONDITIONS, OBSERVATIONS, PROCEDURES)
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}
BY_RESOURCE: dict[str, TableSpec] = {t.resource_type: t for t in TABLES}

LOG_TABLE = "table_snapshots"
LOG_COLUMNS = (("snapshot_id", "bigint"), ("table_name", "string"), ("parent_id", "bigint"),
               ("committed_at", "timestamp"), ("operation", "string"), ("landing_date", "date"))
LOG_DDL = ", ".join(f"{c} {t}" for c, t in LOG_COLUMNS)


def table_spec(name: str) -> TableSpec:
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown warehouse table {name!r}; expected one of {TABLE_NAMES}") from None
