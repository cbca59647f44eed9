"""Mend the warehouse record by record: newest good copies from the landing zone, one row per id.

Loads are never changed in place.  Small columns (ids, load keys, digests) decide which loads hold
rows that must go; only these loads are read as a whole and copied without them.  Ids that many
rows share are summed up before they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bitfilter
from clinlake.functions.parsing import load_key_of_source
from clinlake.operators import flatten, quality
from clinlake.session import materialize
from clinlake.sources import bundles as bundle_source
from clinlake.sources.storage import path_exists
from clinlake.sources.warehouse import Warehouse
from clinlake.spec import TABLE_NAMES, TABLES, table_spec

REPAIR_DDL = ("table_name string, rows_before bigint, no_id bigint, no_patient bigint, repeated bigint, "
              "rows_after bigint")


def _load_keys(rows: DataFrame) -> list[str]:
    return sorted(r["load_key"] for r in rows.select("load_key").distinct().collect())  # a key per load


# ---------------------------------------------------------------- one row per id, none without its patient
def warehouse_repair(wh: Warehouse) -> DataFrame:
    """Remove visible rows without an id, without their patient, or with an id that another row has.

    Of rows with one id, one of the latest load date stays.  Each table that loses rows gets a new
    snapshot.  Returns a row per table with the rows removed for each reason.
    """
    people = materialize(wh.visible_rows("patients").filter("patient_id is not null").select("patient_id").distinct(), "patient-ids")
    return wh.spark.createDataFrame([_repair(wh, table, people) for table in TABLE_NAMES], REPAIR_DDL)


def _repair(wh: Warehouse, table: str, people: DataFrame) -> tuple:
    own = quality.UNIQUE_IDS[table]
    rows = wh.visible_rows(table).withColumn("_place", F.struct(
        load_key_of_source("file_source").alias("day"), "load_key", F.col("patient_id").alias("patient")))
    strangers = materialize(rows.select("patient_id").distinct().join(people, "patient_id", "left_anti"), "unknown-patients")
    rows = _with_doubt(rows, own, strangers)
    groups = rows.filter("_doubt").groupBy(F.col(own).alias("id"), "_place").agg(F.count("*").alias("n")).join(
        strangers.select(F.col("patient_id").alias("_stranger")), F.col("_place.patient") == F.col("_stranger"), "left")
    why = F.when(F.col("id").isNull(), "no_id").when(F.col("_place.patient").isNull() | F.col("_stranger").isNotNull(), "no_patient")
    groups = materialize(groups.select("id", "_place", "_place.load_key", "n", why.alias("why")), "row-groups")
    repeated = materialize(groups.filter("why is null").groupBy("id").agg(
        F.max("_place").alias("stays"), F.sum("n").alias("copies")).filter("copies > 1"), "repeated-ids")

    def total(n: Column) -> Column:
        return F.coalesce(F.sum(n), F.lit(0))

    before = wh.visible_rows(table).count()
    no_id, no_patient = groups.agg(*[total(F.when(F.col("why") == w, F.col("n"))) for w in ("no_id", "no_patient")]).first()
    extra = repeated.agg(total(F.col("copies") - 1)).first()[0]
    if no_id + no_patient + extra:
        surplus = groups.filter("why is null").join(repeated, "id").filter(~F.col("_place").eqNullSafe(F.col("stays")) | (F.col("n") > 1))
        loads = _load_keys(groups.filter("why is not null").select("load_key").union(surplus.select("load_key")))
        rows = rows.filter(F.col("load_key").isin(loads))
        sound = rows.filter(F.col("_doubt") & F.col(own).isNotNull() & F.col("patient_id").isNotNull()) \
            .join(strangers, "patient_id", "left_anti").join(repeated.select(F.col("id").alias(own), "stays"), own, "left")
        copies = sound.filter(F.col("_place").eqNullSafe(F.col("stays"))).dropDuplicates([own])
        kept = [part.select("load_key", *table_spec(table).column_names)
                for part in (rows.filter("not _doubt"), sound.filter("stays is null"), copies)]
        wh.overwrite(table, reduce(DataFrame.unionByName, kept), loads)
    return table, before, no_id, no_patient, extra, before - no_id - no_patient - extra


def _with_doubt(rows: DataFrame, own: str, strangers: DataFrame) -> DataFrame:
    """Add ``_doubt``: false only for rows that surely have an id of their own and a known patient.

    Most rows are sound.  Only a hash of their id is shuffled, and they take no part in later joins.
    """
    repeated = rows.groupBy(F.xxhash64(own).alias("key")).agg(F.count("*").alias("n")).filter("n > 1").select("key")
    doubtful = materialize(bitfilter.key_filter(repeated.union(strangers.select(F.xxhash64("patient_id"))), "key"), "doubtful-keys")
    for flag, column in (("_repeated", own), ("_unknown", "patient_id")):
        rows = bitfilter.with_possible(rows, F.xxhash64(F.xxhash64(column)), doubtful, flag)
    return rows.withColumn("_doubt", F.col(own).isNull() | F.col("_repeated") | F.col("_unknown")).drop("_repeated", "_unknown")


# ---------------------------------------------------------------- newest good copy of each record
def _broken_checks(table: str) -> Column:
    """The checks of the table's suite that a row breaks, as check and column, in order."""
    suite = sorted(table_spec(table).suite, key=lambda c: f"{c.kind} {c.column}")
    return F.array_compact(F.array(*[F.when(quality.unexpected(c), F.lit(f"{c.kind} {c.column}")) for c in suite]))


def _append_new(wh: Warehouse, name: str, rows: DataFrame, keys: list[str]) -> None:
    """Add to the warehouse's table ``name`` the rows whose keys it doesn't have yet."""
    path = f"{wh.root}/{name}"
    if path_exists(wh.spark, path):
        known = wh.spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = materialize(rows.join(known, keys, "left_anti").select(*rows.columns), name)
    rows.write.mode("append").partitionBy("landing_date").parquet(path)


def landing_merge(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Merge landed records into the warehouse; one row per record says what became of it.

    Records that break a check of their table are ``quarantined``.  Of good records with one id, the
    copy that arrived last is ``loaded``: it replaces every visible row of that id.  The others are
    ``superseded``.  Quarantined records are kept as they came, with the broken checks, in the
    warehouse's ``quarantine`` table, and unreadable files are listed in ``ingest_unreadable``.  A
    merge that changes nothing publishes nothing.
    """
    _append_new(wh, "ingest_unreadable", bundle_source.unreadable_bundles(landing), ["file_path"])
    resources = bundle_source.bundle_resources_with(landing, ("arrived_at", "landing_date"))
    resources = materialize(resources.filter(F.col("resource_type").isin([t.resource_type for t in TABLES])), "merge-resources")
    records = reduce(DataFrame.unionByName, [_merge(wh, resources, table) for table in TABLE_NAMES])
    _append_new(wh, "quarantine", records.filter("status = 'quarantined'").drop("status"), ["file_path", "entry_index"])
    return records.drop("resource_json", "landing_date")


def _merge(wh: Warehouse, resources: DataFrame, table: str) -> DataFrame:
    own = quality.UNIQUE_IDS[table]
    # In place of its path, each record carries all that orders copies (arrival, path and position) and its text.
    placed = resources.withColumn("file_path", F.struct(
        F.struct("arrived_at", "file_path", "entry_index").alias("place"), "resource_json", "landing_date"))
    rows = flatten.FLATTENERS[table](placed).withColumnRenamed("file_source", "record").withColumn("failed_checks", _broken_checks(table))
    bad = F.size("failed_checks") > 0
    rows = materialize(rows.select("*", "record.place", "record.place.file_path", "record.landing_date",
                                   F.when(bad, F.col("record.resource_json")).alias("resource_json"))
                       .withColumnRenamed("file_path", "file_source").drop("record"), "merge-rows")
    # Only ids that several good records may have need a comparison.
    repeated = rows.filter(~bad).groupBy(F.xxhash64(own).alias("key")).agg(F.count("*").alias("n")).filter("n > 1")
    rows = bitfilter.with_possible(rows, F.xxhash64(F.xxhash64(own)), bitfilter.key_filter(repeated, "key"), "_repeated")
    rows = materialize(rows.withColumn("_repeated", F.col("_repeated") & ~bad), "merge-marked")
    several = rows.filter("_repeated")
    newest = several.groupBy(own).agg(F.max("place").alias("place")).select("place", F.lit(True).alias("wins"))
    several = several.join(newest, "place", "left").withColumn("status", F.when(F.col("wins"), "loaded").otherwise("superseded")).drop("wins")
    single = rows.filter("not _repeated").withColumn("status", F.when(bad, "quarantined").otherwise("loaded"))
    rows = single.unionByName(materialize(several, "merge-status"))
    _publish(wh, table, own, rows.filter("status = 'loaded'").select(*table_spec(table).column_names))
    return rows.select("place.file_path", "place.entry_index", F.lit(table).alias("table_name"), F.col(own).alias("record_id"),
                       "status", "failed_checks", "resource_json", "landing_date")


def _publish(wh: Warehouse, table: str, own: str, incoming: DataFrame) -> None:
    """Show each incoming row as the only one of its id; rows that are shown so already stay where they are."""
    columns = table_spec(table).columns
    digest = F.sha2(F.to_json(F.struct(*[F.col(c).cast(t).cast("string").alias(c) for c, t in columns])), 256)
    # Shown rows whose id surely doesn't come in are never shuffled to look for it.
    coming = materialize(bitfilter.key_filter(incoming, own), "incoming-keys")
    shown = bitfilter.with_possible(wh.visible_rows(table), F.xxhash64(own), coming, "_coming")
    met = materialize(shown.filter("_coming").select(own, "load_key", digest.alias("old")).join(incoming.select(own), own, "left_semi"), "merge-met")
    fresh = incoming
    if not met.isEmpty():
        copies = met.groupBy(own, "old").agg(F.count("*").alias("n"))
        settled = materialize(copies.join(incoming.select(own, digest.alias("new")), own).groupBy(own).agg(
            F.sum("n").alias("n"), F.min(F.col("old") == F.col("new")).alias("same")).filter("n = 1 and same").select(own), "merge-settled")
        fresh = materialize(incoming.join(settled, own, "left_anti"), "merge-fresh")
    if fresh.isEmpty():
        return
    ids = fresh.select(own)
    loads = _load_keys(met.join(ids, own, "left_semi"))
    shown = shown.filter(F.col("load_key").isin(loads))
    kept = [part.select("load_key", *table_spec(table).column_names)
            for part in (shown.filter("not _coming"), shown.filter("_coming").join(ids, own, "left_anti"))]
    wh.overwrite(table, reduce(DataFrame.unionByName, kept), loads, fresh)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
def warehouse_repair_sql(current_rows_sql) -> str:
    """Rows that each table loses; ``current_rows_sql(table)`` gives the SQL of its visible rows."""
    parts = []
    for table, own in quality.UNIQUE_IDS.items():
        known = f"coalesce(patient_id IN (SELECT patient_id FROM ({current_rows_sql('patients')}) WHERE patient_id IS NOT NULL), false)"
        parts.append(f"""
SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE id IS NULL) AS no_id,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT known) AS no_patient,
       count(*) FILTER (WHERE id IS NOT NULL AND known) - count(DISTINCT id) FILTER (WHERE known) AS repeated,
       count(DISTINCT id) FILTER (WHERE known) AS rows_after
FROM (SELECT {own} AS id, {known} AS known FROM ({current_rows_sql(table)}))""")
    return " UNION ALL ".join(parts)


def landing_merge_sql() -> str:
    """What becomes of each landed record."""
    parts = []
    for table, own in quality.UNIQUE_IDS.items():
        rows = flatten.FLATTEN_SQL[table].replace("file_path AS file_source", "file_path AS file_source, entry_index, arrived_at")
        broken = ", ".join(f"CASE WHEN {quality.violation_sql(c)} THEN '{c.kind} {c.column}' END" for c in table_spec(table).suite)
        parts.append(f"""
SELECT file_source AS file_path, entry_index, '{table}' AS table_name, {own} AS record_id,
       CASE WHEN len(broken) > 0 THEN 'quarantined'
            WHEN row_number() OVER (PARTITION BY {own}, len(broken) = 0
                                    ORDER BY arrived_at DESC, file_source DESC, entry_index DESC) = 1 THEN 'loaded'
            ELSE 'superseded' END AS status, broken AS failed_checks
FROM (SELECT *, list_sort(list_filter([{broken}], lambda x: x IS NOT NULL)) AS broken FROM ({rows}))""")
    return " UNION ALL ".join(parts)
