"""Catalog-level jobs: counts, reopening a warehouse, listing tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.parsing import ref_id
from clinlake.session import new_scratch_dir
from clinlake.sources.storage import path_exists
from clinlake.sources.warehouse import Warehouse
from clinlake.spec import LOG_TABLE, TABLE_NAMES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(wh: Warehouse) -> DataFrame:
    """Visible rows per warehouse table, in one labelled result (0 without a log)."""
    visible = wh.current_visible()
    return _union([
        wh.current_rows(t, visible).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLE_NAMES
    ])


def recover_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reopen the warehouse from stored files in a new session.

    The new session shares the cluster but none of the caller's views or
    settings.  Each table with log rows is registered as a temporary view at
    its current snapshot and counted through SQL; tables without log rows are
    skipped.
    """
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(fresh, root or new_scratch_dir(fresh, "recover"), base=data_dir)
    current = wh.current_snapshots()
    visible = wh.visible_loads(current)
    parts = []
    for t in TABLE_NAMES:
        wh.current_rows(t, visible).createOrReplaceTempView(t)
        parts.append(fresh.sql(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"))
    counts = _union(parts)
    return current.join(counts, "table_name").select("table_name", "snapshot_id", "row_count")


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse tables and load log in a namespace of their own and describe them.

    Tables are registered as external Parquet tables over their stored paths;
    the result comes from the catalog, as ``DESCRIBE`` reports it.  The new
    namespace is dropped afterwards; no existing table is touched.
    """
    namespace = f"clinlake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace}")
    rows = []
    for t in (*TABLE_NAMES, LOG_TABLE):
        path = f"{data_dir.rstrip('/')}/{t}.parquet"
        if not path_exists(spark, path):
            continue
        spark.catalog.createTable(f"{namespace}.{t}", path=path, source="parquet")
        for i, c in enumerate(spark.catalog.listColumns(f"{namespace}.{t}")):
            rows.append((t, i + 1, c.name, c.dataType, bool(c.nullable)))
        spark.sql(f"DROP TABLE {namespace}.{t}")  # external: its files stay
    spark.sql(f"DROP DATABASE {namespace}")
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


CROSS_ZONE_SQL = """
SELECT p.patient_id,
       p.gender,
       p.birth_date,
       e.age_group,
       e.diagnosis_category,
       e.medication_class,
       e.label_readmit_30d,
       size(e.embedding) AS embedding_dim,
       r.n_resources,
       r.n_files,
       b.bucket_id,
       s.n_released,
       s.n_diagnoses
FROM {patients} p
JOIN {embeddings} e ON e.patient_id = p.patient_id AND e.model_version = 'v1'
LEFT JOIN (
  SELECT patient_id, count(*) AS n_resources, count(DISTINCT file_path) AS n_files
  FROM {resources} GROUP BY patient_id
) r ON r.patient_id = p.patient_id
LEFT JOIN {buckets} b ON b.patient_id = p.patient_id
LEFT JOIN (
  SELECT bucket_id, count(*) AS n_released, count(DISTINCT primary_diagnosis_code) AS n_diagnoses
  FROM {released} GROUP BY bucket_id
) s ON s.bucket_id = b.bucket_id
"""


def cross_zone_query(spark: SparkSession, data_dir: str, released: DataFrame, buckets: DataFrame) -> DataFrame:
    """Query the raw, the privacy-protected and the embedding zone in one statement.

    The raw zone has the visible patients and the landed resources, the protected
    zone the sliced release and each patient's bucket.  Zones are passed to the
    statement by name, so nothing is registered in the catalog.  A patient who was
    loaded several times with different values keeps one row, and copies of an
    embedding count once.
    """
    from clinlake.sources import bundles as bundle_source

    wh = Warehouse(spark, new_scratch_dir(spark, "zones"), base=data_dir)
    patients = wh.current_rows("patients", wh.current_visible()).groupBy("patient_id").agg(
        F.max(F.struct("file_source", "gender", "birth_date")).alias("p")).select("patient_id", "p.gender", "p.birth_date")
    resources = bundle_source.bundle_resources(bundle_source.read_landing_table(spark, f"{data_dir}/bundles.parquet"))
    subject = F.get_json_object("resource_json", "$.subject.reference")
    owner = F.when(F.col("resource_type") == "Patient", F.col("resource_id")).otherwise(ref_id(subject))
    return spark.sql(CROSS_ZONE_SQL, patients=patients, released=released, buckets=buckets,
                     embeddings=spark.read.parquet(f"{data_dir}/patient_embeddings.parquet").drop("generated_at").distinct(),
                     resources=resources.select("file_path", owner.alias("patient_id")))


def table_counts_sql(current_rows_sql) -> str:
    """Reference SQL (DuckDB) for :func:`table_counts`."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({current_rows_sql(t)})" for t in TABLE_NAMES)


def recover_tables_sql(current_rows_sql, latest_snapshot_sql: str) -> str:
    """Reference SQL (DuckDB) for :func:`recover_tables`."""
    return (f"SELECT l.table_name, l.snapshot_id, c.row_count FROM ({latest_snapshot_sql}) l "
            f"JOIN ({table_counts_sql(current_rows_sql)}) c USING (table_name)")


# Reference SQL (DuckDB) for :func:`table_catalog`: DuckDB types written as Spark simple strings.
TABLE_CATALOG_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name IN ('patients', 'encounters', 'conditions', 'observations', 'procedures', 'table_snapshots')
"""
