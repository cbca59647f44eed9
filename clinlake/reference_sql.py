"""Reference SQL (DuckDB dialect) for the bundle-derived queries.

Each statement runs over views named after the stored tables (``bundles``,
``patient_embeddings``, ...) and states independently what the matching
Spark job returns.  The test suite compares the two.
"""

from __future__ import annotations

from clinlake.operators import analytics, cohorts, events, flatten, privacy, quality, rules, trajectories, treatments
from clinlake.plans import catalog, ingest, repair
from clinlake.sources import warehouse, writers

_RECORDS = events.with_clauses("records")
_EVENTS = events.with_clauses("events")

CODED_EVENTS_SQL = events.CODED_EVENTS_SQL
ANALYSIS_RECORDS_SQL = events.ANALYSIS_RECORDS_SQL
INTERVAL_MASK_SQL = _RECORDS + privacy.INTERVAL_MASK_SELECT
L_DIVERSITY_AUDIT_SQL = _RECORDS + privacy.L_DIVERSITY_AUDIT_SELECT
BUCKET_FALLBACK_SQL = _RECORDS + privacy.BUCKET_FALLBACK_SELECT
MUTUAL_INFORMATION_SQL = _RECORDS + analytics.mutual_information_select()
_FLAGS, _PAIRS = analytics.cooccurrence_select()
COOCCURRENCE_CORRELATION_SQL = _RECORDS + ",\n" + _FLAGS + _PAIRS
_STAYS = ",\n" + analytics.ENDPOINT_LABELS_BLOCK.format(
    patient=flatten.sql_ref("$.subject.reference"), start=flatten.sql_instant("$.period.start"),
    end=flatten.sql_instant("$.period.end"))
ENDPOINT_LABELS_SQL = _EVENTS + _STAYS + analytics.ENDPOINT_LABELS_SELECT
TREATMENT_COMPARISON_SQL = _RECORDS + _STAYS + treatments.TREATMENT_COMPARISON_SELECT
WAREHOUSE_REPAIR_SQL = repair.warehouse_repair_sql(warehouse.current_rows_sql)
LANDING_MERGE_SQL = repair.landing_merge_sql()
PROGRESSION_CURVE_SQL = _EVENTS + analytics.PROGRESSION_CURVE_SELECT
WAREHOUSE_INTEGRITY_SQL = quality.warehouse_integrity_sql(warehouse.current_rows_sql)
EMBEDDING_ROLLUP_SQL = analytics.EMBEDDING_ROLLUP_SQL
CODE_VOCABULARY_SQL = _EVENTS + trajectories.CODE_VOCABULARY_SELECT

TAXONOMY_CLOSURE_SQL = rules.TAXONOMY_CLOSURE_SQL
RULE_VIOLATIONS_SQL = ("WITH RECURSIVE " + _EVENTS.removeprefix("WITH ") + ",\n" + rules.TAXONOMY_CLOSURE_BLOCK.strip()
                       + ",\n" + rules.RULE_VIOLATIONS_BLOCK.strip()
                       + "\nSELECT * FROM order_hits UNION ALL SELECT * FROM inter_hits")
_SEQS = _EVENTS + ",\nvocab AS (" + trajectories.CODE_VOCABULARY_SELECT + "),\n" + trajectories.PATIENT_SEQUENCES_BLOCK.strip()
PATIENT_SEQUENCES_SQL = _SEQS + "\nSELECT * FROM seqs"
_SCORED = _SEQS + ",\n" + trajectories.PAIR_SCORES_BLOCK.strip()
SWAP_CONDITIONAL_CODES_SQL = _SCORED + trajectories.SWAP_CONDITIONAL_CODES_SELECT
SWAP_CONDITIONAL_VISITS_SQL = _SCORED + trajectories.SWAP_CONDITIONAL_VISITS_SELECT
READ_AS_OF_SQL = warehouse.rows_as_of_append_sql("observations", "2025-10-28")
DELETE_BY_SOURCE_SQL = warehouse.rows_after_delete_sql("conditions", "2025-03-14")
_DAY_BUNDLES = "(SELECT * FROM bundles WHERE landing_date = DATE '2026-01-05')"
APPEND_LOAD_SQL = (f"SELECT * FROM ({warehouse.current_rows_sql('patients')}) UNION ALL SELECT * FROM ("
                   + flatten.FLATTEN_PATIENTS_SQL.replace("FROM bundles", f"FROM {_DAY_BUNDLES}") + ")")

SENSITIVITY_CLASSES_SQL = _RECORDS + privacy.SENSITIVITY_CLASSES_SELECT
RECOVER_TABLES_SQL = catalog.recover_tables_sql(warehouse.current_rows_sql, warehouse.LATEST_SNAPSHOT_SQL)

PROMPT_MAPPING_SQL = cohorts.prompt_mapping_sql(
    cohorts.condition_cohort_sql(warehouse.current_rows_sql("conditions"), warehouse.current_rows_sql("patients")))
PARTITIONED_WRITE_SQL = writers.ENCOUNTERS_BY_MONTH_SQL
PARTITION_EMBEDDINGS_SQL = writers.EMBEDDINGS_BY_GROUP_SQL
TABLE_CATALOG_SQL = catalog.TABLE_CATALOG_SQL
DAILY_INGEST_SQL = ingest.daily_ingest_sql("2026-01-05")
INGEST_RETRY_SQL = DAILY_INGEST_SQL

MONDRIAN_BUCKETS_SQL = (_RECORDS + f""",
records_aged AS (
  SELECT r.*, pat.age AS age_years FROM records r JOIN pat USING (patient_id)
),""" + privacy.mondrian_sql(10, 3, 8))

# The jobs' fixed preparation seed (clinlake.jobs.PREPARATION_SEED).
_SEED = "clinlake-preparation"
ATTRIBUTE_GROUPS_SQL = (_RECORDS + ",\nmasked AS (" + privacy.INTERVAL_MASK_SELECT + ")"
                        + analytics.attribute_groups_select(
                            ("age_group", "gender", "primary_diagnosis_code", "medication_code", "procedure_code",
                             "systolic_masked"), 0.05,
                            analytics.mutual_information_select(
                                ("age_group", "gender", "primary_diagnosis_code", "medication_code", "procedure_code",
                                 "systolic_masked")).replace("FROM records", "FROM records JOIN (SELECT patient_id, systolic_masked FROM masked) USING (patient_id)")))
DATASET_SPLIT_SQL = events.with_clauses("latest") + cohorts.dataset_split_select(_SEED)
MLM_MASKING_SQL = _SEQS + trajectories.mlm_masking_select(_SEED)
SWAP_RANDOM_VISITS_SQL = _SEQS + trajectories.swap_random_visits_select(_SEED)
SWAP_RANDOM_CODES_SQL = _SEQS + trajectories.swap_random_codes_select(_SEED)

BY_QUERY = {
    "treatment_comparison": TREATMENT_COMPARISON_SQL,
    "warehouse_repair": WAREHOUSE_REPAIR_SQL,
    "landing_merge": LANDING_MERGE_SQL,
    "attribute_groups": ATTRIBUTE_GROUPS_SQL,
    "dataset_split": DATASET_SPLIT_SQL,
    "mlm_masking": MLM_MASKING_SQL,
    "swap_random_visits": SWAP_RANDOM_VISITS_SQL,
    "swap_random_codes": SWAP_RANDOM_CODES_SQL,
    "swap_conditional_codes": SWAP_CONDITIONAL_CODES_SQL,
    "swap_conditional_visits": SWAP_CONDITIONAL_VISITS_SQL,
    "mondrian_buckets": MONDRIAN_BUCKETS_SQL,
    "prompt_mapping": PROMPT_MAPPING_SQL,
    "partitioned_write": PARTITIONED_WRITE_SQL,
    "partition_embeddings": PARTITION_EMBEDDINGS_SQL,
    "table_catalog": TABLE_CATALOG_SQL,
    "daily_ingest": DAILY_INGEST_SQL,
    "ingest_retry": INGEST_RETRY_SQL,
    "sensitivity_classes": SENSITIVITY_CLASSES_SQL,
    "recover_tables": RECOVER_TABLES_SQL,
    "taxonomy_closure": TAXONOMY_CLOSURE_SQL,
    "rule_violations": RULE_VIOLATIONS_SQL,
    "patient_sequences": PATIENT_SEQUENCES_SQL,
    "read_as_of": READ_AS_OF_SQL,
    "delete_by_source": DELETE_BY_SOURCE_SQL,
    "append_load": APPEND_LOAD_SQL,
    "coded_events": CODED_EVENTS_SQL,
    "analysis_records": ANALYSIS_RECORDS_SQL,
    "interval_mask": INTERVAL_MASK_SQL,
    "l_diversity_audit": L_DIVERSITY_AUDIT_SQL,
    "bucket_fallback": BUCKET_FALLBACK_SQL,
    "mutual_information": MUTUAL_INFORMATION_SQL,
    "cooccurrence_correlation": COOCCURRENCE_CORRELATION_SQL,
    "endpoint_labels": ENDPOINT_LABELS_SQL,
    "progression_curve": PROGRESSION_CURVE_SQL,
    "warehouse_integrity": WAREHOUSE_INTEGRITY_SQL,
    "embedding_rollup": EMBEDDING_ROLLUP_SQL,
    "code_vocabulary": CODE_VOCABULARY_SQL,
}
