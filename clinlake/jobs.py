"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the landing zone
``bundles.parquet``, the five warehouse tables and ``table_snapshots.parquet``
(plus ``knowledge_edges.parquet`` and ``patient_embeddings.parquet``), each as
``<name>.parquet``.  Jobs that write never touch ``data_dir``: they layer a
new warehouse folder over it under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import (analytics, cohorts, events, flatten, hazards, hierarchy, linkage, models, patterns, privacy, profiles,
                                quality, rules, similarity, trajectories, treatments)
from clinlake.plans import catalog, ingest, ledger, pretraining, release, repair
from clinlake.session import materialize, new_scratch_dir
from clinlake.sources import bundles as bundle_source
from clinlake.sources import writers
from clinlake.sources.warehouse import Warehouse, snapshot_row_frame
from clinlake.spec import GENDERS, TABLE_NAMES, table_spec


def use_utc(spark: SparkSession) -> None:
    """Jobs define times without an offset as UTC; run them in a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing zone: one row per landed bundle file."""
    use_utc(spark)
    return bundle_source.read_landing_table(spark, f"{data_dir}/bundles.parquet")


def resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every readable landed bundle, one row per resource."""
    return bundle_source.bundle_resources(landing(spark, data_dir))


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The stored warehouse in ``data_dir``, with a fresh folder for anything written."""
    use_utc(spark)
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"), base=data_dir)


# ---------------------------------------------------------------- bundles
def bundle_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per resource entry of every readable bundle: file, position, type, id and raw JSON."""
    return resources(spark, data_dir)


def resource_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources per type across all readable bundles, with the warehouse table each type loads into."""
    return flatten.resource_routing(resources(spark, data_dir))


def unreadable_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content is not one valid JSON object."""
    return bundle_source.unreadable_bundles(landing(spark, data_dir))


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient resources in the twelve-column patients layout."""
    return flatten.flatten_table(resources(spark, data_dir), "patients")


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter resources in the eight-column encounters layout."""
    return flatten.flatten_table(resources(spark, data_dir), "encounters")


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition resources in the six-column conditions layout."""
    return flatten.flatten_table(resources(spark, data_dir), "conditions")


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation resources in the eight-column layout; numeric and coded values as text."""
    return flatten.flatten_table(resources(spark, data_dir), "observations")


def flatten_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure resources in the five-column procedures layout."""
    return flatten.flatten_table(resources(spark, data_dir), "procedures")


# ---------------------------------------------------------------- warehouse reads
def current_rows(spark: SparkSession, data_dir: str, table: str = "encounters") -> DataFrame:
    """Rows of ``table`` visible in its current snapshot, every stored copy kept."""
    return warehouse(spark, data_dir).current_rows(table)


def condition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible conditions whose text contains 'diabetic retinopathy' (case-sensitive)."""
    return cohorts.condition_search(warehouse(spark, data_dir).current_rows("conditions"))


def condition_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retinopathy conditions joined to their visible patients: patient, encounter, text."""
    wh = warehouse(spark, data_dir)
    return cohorts.condition_cohort(wh.current_rows("conditions"), wh.current_rows("patients"))


def prompt_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retinopathy cohort row with its image-generation prompt."""
    return cohorts.prompt_mapping(condition_cohort(spark, data_dir))


# ---------------------------------------------------------------- load log
def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's current snapshot id from the load log."""
    return warehouse(spark, data_dir).latest_snapshot()


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load-log row with its newest-first position and its table's snapshot count."""
    return warehouse(spark, data_dir).snapshot_history()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible rows of each warehouse table."""
    return catalog.table_counts(warehouse(spark, data_dir))


def snapshot_rollback(spark: SparkSession, data_dir: str, table: str = "observations",
                      landing_date: str = "2025-06-30") -> DataFrame:
    """Roll ``table`` back to its append of ``landing_date``; returns the new log row."""
    wh = warehouse(spark, data_dir)
    target = wh.snapshot_of_append(table, landing_date)
    row = wh.rollback(table, target)
    return snapshot_row_frame(spark, row)


def delete_by_source(spark: SparkSession, data_dir: str, table: str = "conditions",
                     landing_date: str = "2025-03-14") -> DataFrame:
    """Hide the rows loaded from files of ``landing_date``; returns the visible rows after."""
    wh = warehouse(spark, data_dir)
    wh.delete_date(table, landing_date)
    return wh.current_rows(table)


def read_as_of(spark: SparkSession, data_dir: str, table: str = "observations",
               landing_date: str = "2025-10-28") -> DataFrame:
    """Rows of ``table`` as they were at its latest append of ``landing_date``."""
    wh = warehouse(spark, data_dir)
    return wh.read_as_of(table, wh.snapshot_of_append(table, landing_date))


def append_load(spark: SparkSession, data_dir: str, table: str = "patients",
                landing_date: str = "2026-01-05") -> DataFrame:
    """Append one landing date's flattened batch without validation."""
    wh = warehouse(spark, data_dir)
    day = landing(spark, data_dir).filter(F.col("landing_date") == F.lit(landing_date).cast("date"))
    batch = flatten.flatten_table(bundle_source.bundle_resources(day), table)
    wh.append(table, batch, landing_date)
    return wh.current_rows(table)


def recover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen the warehouse in a new session; current snapshot and visible rows per table."""
    return catalog.recover_tables(spark, data_dir)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse tables registered in one namespace, one row per column."""
    return catalog.table_catalog(spark, data_dir)


# ---------------------------------------------------------------- quality
def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null check of observations.patient_id over all stored rows."""
    wh = warehouse(spark, data_dir)
    return quality.expect_not_null(wh.stored("observations"), "observations", "patient_id")


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed-value check of patients.gender over all stored rows (nulls ignored)."""
    wh = warehouse(spark, data_dir)
    return quality.expect_in_set(wh.stored("patients"), "patients", "gender", GENDERS)


def expect_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """36-character check of patients.patient_id over all stored rows (nulls ignored)."""
    wh = warehouse(spark, data_dir)
    return quality.expect_length(wh.stored("patients"), "patients", "patient_id", 36, 36)


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's quality suite over all stored rows, one row per check."""
    wh = warehouse(spark, data_dir)
    return quality.validate_suite({t: wh.stored(t) for t in TABLE_NAMES})


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table summary of the quality suites over visible rows."""
    wh = warehouse(spark, data_dir)
    visible = wh.current_visible()
    return quality.validation_report({t: wh.current_rows(t, visible) for t in TABLE_NAMES})


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and references to missing rows across the visible warehouse."""
    wh = warehouse(spark, data_dir)
    visible = wh.current_visible()
    return quality.warehouse_integrity({t: wh.current_rows(t, visible) for t in TABLE_NAMES})


# ---------------------------------------------------------------- clinical records
def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest copy of every clinical resource in the landing zone.

    Every clinical job reads this frame in several branches (events,
    encounters, patients, observations).  It is written out once, so the
    bundle JSON is parsed once per job and each branch scans only the columns
    it uses.
    """
    parsed = events.latest_resources(bundle_source.bundle_resources_with(landing(spark, data_dir), ("arrived_at",)))
    return materialize(parsed, "latest")


def coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis, procedure and medication codes of all patients on one timeline."""
    return events.coded_events(latest(spark, data_dir))


def analysis_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis record per patient: age group, gender, latest systolic pressure and codes."""
    return events.analysis_records(latest(spark, data_dir))


# ---------------------------------------------------------------- privacy
# Seed for reproducible training-data preparation (masking, swaps, dataset
# splits).  Privacy jobs never use it: they draw a fresh secret seed per run.
PREPARATION_SEED = "clinlake-preparation"


def _records(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Analysis records; written out once when a job reads them several times."""
    records = analysis_records(spark, data_dir)
    return materialize(records, "records") if reused else records


def interval_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic pressure with its width-10 interval text."""
    return privacy.interval_mask(_records(spark, data_dir)).select("patient_id", "systolic_bp", "systolic_masked")


def l_diversity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-and-gender buckets with fewer than 3 distinct diagnosis codes."""
    return privacy.l_diversity_audit(_records(spark, data_dir), 3)


def bucket_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's bucket, or the generic fallback bucket for all when any bucket fails."""
    return privacy.bucket_fallback(_records(spark, data_dir, reused=True), 3).select("patient_id", "bucket_id")


def slicing(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """l-diverse release with the two column groups permuted against each other inside buckets."""
    records = privacy.bucket_fallback(privacy.interval_mask(_records(spark, data_dir)), 3)
    return privacy.slicing(records, 3, seed=seed)


def dp_laplace(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Systolic pressure with Laplace noise (epsilon 1, sensitivity 1) under a fresh secret seed."""
    return privacy.dp_laplace(_records(spark, data_dir), "systolic_bp", 1.0, 1.0, seed=seed) \
        .select("patient_id", "systolic_bp", "systolic_bp_dp")


def dp_gaussian(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Systolic pressure with Gaussian noise for (0.5, 1e-5) under a fresh secret seed."""
    return privacy.dp_gaussian(_records(spark, data_dir), "systolic_bp", 0.5, 1e-5, 1.0, seed=seed) \
        .select("patient_id", "systolic_bp", "systolic_bp_dp")


def sensitivity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, medium or low sensitivity per record from group size and outlier score."""
    return privacy.sensitivity_classes(_records(spark, data_dir, reused=True)) \
        .select("patient_id", "group_size", "z", "sensitivity_class")


def dp_budgeted(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Laplace noise with a per-class share of a global budget of 1."""
    classified = privacy.sensitivity_classes(_records(spark, data_dir, reused=True))
    return privacy.dp_budgeted(classified, 1.0, seed=seed) \
        .select("patient_id", "sensitivity_class", "epsilon", "systolic_bp", "systolic_bp_dp")


def repeated_release(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Each year's systolic pressures with noise, as far as one budget per patient allows.

    ``ledger_dir`` keeps what releases have cost; without it a new ledger is started.
    """
    lat = latest(spark, data_dir)
    records = materialize(events.analysis_records(lat), "records")
    classes = privacy.sensitivity_classes(records).select(
        "patient_id", "sensitivity_class", privacy.class_epsilon(1.0, privacy.DEFAULT_WEIGHTS).alias("epsilon"))
    yearly = events.latest_systolic(lat, by_year=True).filter("systolic_bp is not null")
    requests = materialize(yearly.join(classes, "patient_id").select(
        "patient_id", "sensitivity_class", "epsilon", F.col("year").alias("release"), F.col("systolic_bp").alias("value")), "requests")
    released = ledger.release_within_budget(requests, ledger_dir or new_scratch_dir(spark, "budget-ledger"))
    return released.join(requests.select("patient_id", "release", "sensitivity_class"), ["patient_id", "release"]).select(
        "patient_id", F.col("release").alias("year"), "sensitivity_class", F.col("epsilon").cast("double").alias("epsilon"),
        "status", F.col("spent").cast("double").alias("spent"), F.col("noisy").alias("systolic_bp_dp"))


def linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest attribute combinations that single each patient record out."""
    lat = latest(spark, data_dir)
    people = events.latest_patients(lat).select("patient_id", "address_city", "marital_status")
    return linkage.linkage_risk(privacy.interval_mask(events.analysis_records(lat)).join(people, "patient_id"))


# ---------------------------------------------------------------- analytics
def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of every pair of the five categorical attributes."""
    return analytics.mutual_information(_records(spark, data_dir))


ATTRIBUTE_GROUP_COLUMNS = ("age_group", "gender", "primary_diagnosis_code", "medication_code",
                           "procedure_code", "systolic_masked")


def attribute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice group of each attribute by colouring the weak-dependence graph."""
    records = privacy.interval_mask(_records(spark, data_dir))
    return analytics.attribute_groups(records, ATTRIBUTE_GROUP_COLUMNS, 0.05)


def cooccurrence_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of per-patient disease-domain flags for every domain pair."""
    lat = latest(spark, data_dir)
    return analytics.cooccurrence_correlation(events.analysis_records(lat), events.coded_events(lat))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored patient embeddings."""
    return spark.read.parquet(f"{data_dir}/patient_embeddings.parquet")


def embedding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean embedding at every level of the age, diagnosis, medication hierarchy."""
    return analytics.embedding_rollup(embeddings(spark, data_dir))


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients whose history is most similar to each patient's, going by their embeddings."""
    return similarity.similar_patients(embeddings(spark, data_dir))


def endpoint_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission, progression and prolonged-stay labels per patient."""
    lat = latest(spark, data_dir)
    return analytics.endpoint_labels(analytics.latest_encounters(lat), events.coded_events(lat))


def progression_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of diabetes patients still free of retinopathy, by month since their diagnosis."""
    return analytics.progression_curve(coded_events(spark, data_dir))


def progression_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How age, sex, other diseases and drugs change the hazard of retinopathy in diabetes."""
    lat = latest(spark, data_dir)
    coded = events.coded_events(lat)
    return hazards.proportional_hazards(
        hazards.progression_factors(analytics.progression_times(coded), coded, events.latest_patients(lat)))


def treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's drug treatment as episodes: when, which drugs, and how long it paused."""
    return treatments.treatment_episodes(coded_events(spark, data_dir))


def treatment_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each lab value moved along each treatment episode."""
    lat = latest(spark, data_dir)
    episodes = materialize(treatments.treatment_episodes(events.coded_events(lat)), "episodes")
    return treatments.treatment_labs(episodes, treatments.lab_readings(lat))


def treatment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether patients given a drug in hospital are readmitted less often than similar patients without it."""
    lat = latest(spark, data_dir)
    coded = events.coded_events(lat)
    return treatments.treatment_comparison(analytics.readmitted_stays(analytics.latest_encounters(lat)), coded,
                                           events.analysis_records(lat, coded))


def disease_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diseases many patients have together, and how far beyond chance."""
    return patterns.disease_combinations(coded_events(spark, data_dir))


def care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diagnoses, procedures and drugs follow one another in many patients."""
    return patterns.care_pathways(coded_events(spark, data_dir))


# ---------------------------------------------------------------- trajectories and rules
def knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored code hierarchy and clinical rules."""
    return spark.read.parquet(f"{data_dir}/knowledge_edges.parquet")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded events; cheap to re-derive, since the parsed resources are already written out."""
    return coded_events(spark, data_dir)


def code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense token id per medical code, after the reserved ids."""
    return trajectories.code_vocabulary(coded_events(spark, data_dir))


def _sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient sequences computed once and written out."""
    ev = _events(spark, data_dir)
    return materialize(trajectories.patient_sequences(ev, trajectories.code_vocabulary(ev)), "sequences")


def patient_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: chronological tokens, visit and position ids, at most 512 long."""
    ev = _events(spark, data_dir)
    return trajectories.patient_sequences(ev, trajectories.code_vocabulary(ev))


def mlm_masking(spark: SparkSession, data_dir: str, seed: str = PREPARATION_SEED) -> DataFrame:
    """Sequences with 15% of code positions masked and the originals as targets."""
    return trajectories.mlm_masking(patient_sequences(spark, data_dir), 0.15, seed)


def swap_random_codes(spark: SparkSession, data_dir: str, seed: str = PREPARATION_SEED) -> DataFrame:
    """Sequences with two random codes from different visits exchanged."""
    return trajectories.swap_random_codes(patient_sequences(spark, data_dir), seed)


def swap_conditional_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences with the most one-sidedly ordered code pair exchanged."""
    return trajectories.swap_conditional_codes(_sequences(spark, data_dir))


def swap_random_visits(spark: SparkSession, data_dir: str, seed: str = PREPARATION_SEED) -> DataFrame:
    """Sequences with two random visits exchanged as blocks."""
    return trajectories.swap_random_visits(patient_sequences(spark, data_dir), seed)


def swap_conditional_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences with the most one-sidedly ordered visit pair exchanged."""
    return trajectories.swap_conditional_visits(_sequences(spark, data_dir))


def taxonomy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every code in the hierarchy, with the fewest edges."""
    return rules.taxonomy_closure(knowledge(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients breaking an order or drug-interaction rule, with the rule's weight."""
    return rules.rule_violations(coded_events(spark, data_dir), knowledge(spark, data_dir))


# ---------------------------------------------------------------- images and writers
def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retinopathy image manifest partitioned by generation day; return it read back."""
    manifest = cohorts.image_manifest(latest(spark, data_dir))
    path = new_scratch_dir(spark, "image-manifest")
    writers.write_partitioned(manifest.withColumn("generated_day", F.to_date("generated_at")), path, ["generated_day"])
    return spark.read.parquet(path).select(*MANIFEST_COLUMNS)


MANIFEST_COLUMNS = ("image_id", "patient_id", "encounter_id", "diagnosis_code", "condition_text",
                    "modality", "image_path", "generated_at")


def dataset_split(spark: SparkSession, data_dir: str, seed: str = PREPARATION_SEED) -> DataFrame:
    """Train, validation or test per image-manifest patient at 80/10/10."""
    return cohorts.dataset_split(cohorts.image_manifest(latest(spark, data_dir)), seed)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored encounters partitioned by start month and read them back."""
    wh = warehouse(spark, data_dir)
    rows = wh.stored("encounters").drop("load_key")
    path = new_scratch_dir(spark, "encounters-by-month")
    writers.write_by_month(rows, path, "period_start")
    schema = table_spec("encounters").ddl + ", start_month string"
    return spark.read.schema(schema).parquet(path)


EMBEDDING_DDL = ("patient_id string, model_version string, embedding array<float>, age_group string, "
                 "diagnosis_category string, medication_class string, label_readmit_30d int, generated_at timestamp")
EMBEDDING_PARTITIONS = ("age_group", "diagnosis_category", "medication_class")


def partition_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write embeddings partitioned by age group, diagnosis category and medication class."""
    path = new_scratch_dir(spark, "embeddings-by-group")
    writers.write_partitioned(embeddings(spark, data_dir), path, EMBEDDING_PARTITIONS)
    cols = [c.split()[0] for c in EMBEDDING_DDL.split(", ")]
    return writers.read_partitioned(spark, path, EMBEDDING_DDL, EMBEDDING_PARTITIONS).select(*cols)


# ---------------------------------------------------------------- loads
def daily_ingest(spark: SparkSession, data_dir: str, landing_date: str = "2026-01-05") -> DataFrame:
    """Validated load of one landing date into the warehouse; one report row per table."""
    return ingest.daily_ingest(warehouse(spark, data_dir), landing(spark, data_dir), landing_date)


def ingest_retry(spark: SparkSession, data_dir: str, landing_date: str = "2026-01-05") -> DataFrame:
    """Run the daily load twice on one warehouse; the second run's report."""
    wh = warehouse(spark, data_dir)
    first = ingest.daily_ingest(wh, landing(spark, data_dir), landing_date)
    first.collect()
    return ingest.daily_ingest(wh, landing(spark, data_dir), landing_date)


def landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing zone into the warehouse: what became of each landed record, and why."""
    return repair.landing_merge(warehouse(spark, data_dir), landing(spark, data_dir))


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave one visible row per id and none without its patient; how many rows each table lost."""
    return repair.warehouse_repair(warehouse(spark, data_dir))


# ---------------------------------------------------------------- releases
def lineage_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sliced release and record its lineage."""
    root = new_scratch_dir(spark, "release")
    release.write_release(slicing(spark, data_dir), f"{root}/data")
    params = release.slicing_params(3, 10.0, privacy.SLICE_GROUPS)
    return release.lineage_record(spark, f"{root}/data", params, f"{root}/lineage")


def privacy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end protected release written with its lineage; returns the lineage rows."""
    root = new_scratch_dir(spark, "release")
    return release.privacy_release(_records(spark, data_dir, reused=True), f"{root}/data", f"{root}/lineage")


def release_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the visible warehouse; one row per source table says what the release rests on."""
    root = new_scratch_dir(spark, "release")
    return release.release_provenance(warehouse(spark, data_dir), f"{root}/data", f"{root}/lineage")


# ---------------------------------------------------------------- models
def _pcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group PCA scores computed once and written out."""
    return materialize(models.group_pca(embeddings(spark, data_dir)), "pcs")


def group_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top four principal-component scores per patient, globally and per age group."""
    return models.group_pca(embeddings(spark, data_dir)).select("patient_id", "grp", "pcs")


def group_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and linear SVM per reduced group, with accuracy and AUC."""
    return models.group_classifiers(_pcs(spark, data_dir))


def hierarchy_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well local models predict readmission at every level of the age, diagnosis, medication hierarchy."""
    return hierarchy.hierarchy_classifiers(embeddings(spark, data_dir))


def resolution_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's model resolution: coarsest meeting 0.7 accuracy, else the best."""
    pcs = _pcs(spark, data_dir)
    return models.resolution_routing(pcs, models.group_classifiers(pcs), 0.7, "logistic")


def multi_resolution_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission prediction per patient from the model of its routed resolution."""
    return models.multi_resolution_classify(_pcs(spark, data_dir))


def cross_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One SQL statement over the raw, the protected and the embedding zone."""
    buckets = bucket_fallback(spark, data_dir)
    return catalog.cross_zone_query(spark, data_dir, slicing(spark, data_dir), buckets)


def mondrian_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mondrian k-anonymous, l-diverse buckets on age and systolic pressure."""
    lat = latest(spark, data_dir)
    records = events.with_age_years(lat, events.analysis_records(lat))
    return privacy.mondrian_buckets(records, k=10, l_value=3, max_depth=8)


def _releasable(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Masked records in Mondrian buckets that may be released, and each attribute's column group."""
    lat = latest(spark, data_dir)
    records = privacy.interval_mask(events.with_age_years(lat, events.analysis_records(lat)))
    records = materialize(records, "records")
    groups = analytics.attribute_groups(records, ATTRIBUTE_GROUP_COLUMNS, 0.05).collect()  # one row per attribute
    buckets = privacy.mondrian_buckets(records, k=10, l_value=3, max_depth=8).select("patient_id", "bucket_id")
    return privacy.withhold_failing(records.join(buckets, "patient_id"), 10, 3), [tuple(r) for r in groups]


def mondrian_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records released in Mondrian buckets, with groups of correlated columns permuted against each other."""
    records, groups = _releasable(spark, data_dir)
    columns = [[a for a, g in groups if g == group] for group in sorted({g for _, g in groups})]
    folder = new_scratch_dir(spark, "mondrian-release")
    release.write_release(privacy.slicing(records, 3, columns), folder)
    return spark.read.parquet(folder).select("bucket_id", "age_group", "gender", "systolic_masked",
                                             "primary_diagnosis_code", "medication_code", "procedure_code")


def release_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the dependence between attributes survives the Mondrian release, pair by pair."""
    records, groups = _releasable(spark, data_dir)
    return analytics.release_utility(materialize(records, "releasable"), groups)


def order_pretraining_examples(spark: SparkSession, data_dir: str, seed: str = PREPARATION_SEED) -> DataFrame:
    """Masked and permuted pretraining examples with order labels and rule penalties."""
    ev = _events(spark, data_dir)
    vocab = materialize(trajectories.code_vocabulary(ev), "vocabulary")
    seqs = materialize(trajectories.patient_sequences(ev, vocab), "sequences")
    return pretraining.order_pretraining_examples(seqs, vocab, knowledge(spark, data_dir), seed)


# ---------------------------------------------------------------- profiles
def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visible encounters by class: how many, how long and when."""
    return profiles.encounter_summary(current_rows(spark, data_dir, "encounters"))


def observation_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest visible value of every kind of observation."""
    return profiles.observation_latest(current_rows(spark, data_dir, "observations"))
