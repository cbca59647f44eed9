"""Incremental ingest: load each newly landed bundle file exactly once.

Bundles arrive as JSON files (:func:`landing_files_stream`) or as files of a
landing table (:func:`landing_table_stream`).  Either is a Structured Streaming
file source with a declared schema, so Spark's checkpoint records which of them
were processed.  Bundles are known by their ``file_path``: a path that an earlier
micro-batch took, or that comes twice in one, is taken once, and rows of files that
a daily load has published aren't loaded again.  A copy under another path is a new file.
Each micro-batch goes through the same validation gate as the daily load,
with the micro-batch as the load.  A re-executed micro-batch (after a crash
between the write and the checkpoint commit) is recognised by its batch id
in the load log and its inventory partition is overwritten, so files are
counted and loaded once however often the stream stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.parsing import LOAD_DATE_SEGMENT
from clinlake.plans.ingest import load_batch
from clinlake.session import materialize
from clinlake.sources import bundles as bundle_source
from clinlake.sources.storage import path_exists
from clinlake.sources.warehouse import Warehouse

INVENTORY_DDL = "file_path string, landing_date date, readable boolean, n_resources int"


def landing_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of the bundles in a growing landing table of Parquet files."""
    return spark.readStream.schema(bundle_source.LANDING_SCHEMA) \
        .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)


def landing_files_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                         logical_root: str | None = None) -> DataFrame:
    """Stream of landed bundle files with the landing-zone columns.

    Files are taken oldest first by modification time.  ``logical_root``, when
    given, replaces ``landing_dir`` at the start of reported paths (for
    example the object-store URI the files were copied from).
    """
    reader = spark.readStream.format("text").option("wholetext", "true") \
        .option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_dir)
    path = F.col("_metadata.file_path")
    if logical_root is not None:
        # Paths are reported as URIs; keep the part below the landing folder.
        root = landing_dir.rstrip("/").removeprefix("file:")
        relative = F.substring_index(F.regexp_replace(path, "^file:", ""), root, -1)
        path = F.concat(F.lit(logical_root.rstrip("/")), relative)
    return raw.select(
        path.alias("file_path"),
        F.to_date(F.regexp_extract(path, LOAD_DATE_SEGMENT, 1)).alias("landing_date"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def ingest_batch(wh: Warehouse, inventory_dir: str, tag: str):
    """``foreachBatch`` function: inventory, validate and load one micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, inventory_dir):
            known = spark.read.schema(INVENTORY_DDL + ", batch_id bigint").parquet(inventory_dir) \
                .filter(F.col("batch_id") != batch_id).select("file_path")
            batch = batch.join(known, "file_path", "left_anti")
        landed = materialize(batch.dropDuplicates(["file_path"]), "stream-batch")
        bundle_source.bundle_inventory(landed).write.mode("overwrite") \
            .parquet(f"{inventory_dir}/batch_id={batch_id}")
        load_tag = f"{tag}-{batch_id}"
        done = wh.log().filter(F.col("load_key").startswith(load_tag + "~")).select("table_name").distinct().collect()
        resources = materialize(bundle_source.bundle_resources(landed), "stream-resources")
        dates = [r[0] for r in landed.select(F.date_format("landing_date", "yyyy-MM-dd")).distinct().collect() if r[0]]
        load_batch(wh, resources, None, {r["table_name"] for r in done}, load_tag=load_tag, dates=dates)

    return run


def run_incremental_ingest(stream: DataFrame, wh: Warehouse, checkpoint_dir: str, inventory_dir: str,
                           tag: str = "stream") -> None:
    """Process every file of the stream not yet seen, then stop (``availableNow`` trigger)."""
    query = stream.writeStream.foreachBatch(ingest_batch(wh, inventory_dir, tag)) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_inventory(spark: SparkSession, inventory_dir: str) -> DataFrame:
    """One row per processed landed file."""
    return spark.read.schema(INVENTORY_DDL + ", batch_id bigint").parquet(inventory_dir) \
        .select("file_path", "landing_date", "readable", "n_resources")
