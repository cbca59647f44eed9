"""Protected releases and their lineage.

A release is a folder of Parquet files.  Its lineage record holds one row per
data file: the file's size and SHA-256, the release's row count, a row digest
that does not depend on file layout, the privacy parameters (never the seed)
and the time recorded.  :func:`integrity_verify` recomputes the file hashes
and compares them with the record.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import events, privacy
from clinlake.plans import catalog
from clinlake.session import materialize
from clinlake.sources.warehouse import Warehouse
from clinlake.spec import TABLE_NAMES

LINEAGE_DDL = ("release_id string, file_name string, n_bytes bigint, sha256 string, n_rows bigint, "
               "row_digest string, params map<string,string>, recorded_at timestamp")
VERIFY_DDL = "file_name string, status string, recorded_sha256 string, actual_sha256 string"


def write_release(df: DataFrame, folder: str, n_files: int | None = None) -> None:
    """Write the release rows as Parquet; ``n_files`` fixes the number of files.

    Files are kept small enough to be hashed whole by one task.
    """
    out = df.repartition(n_files) if n_files else df
    out.write.option("maxRecordsPerFile", 5_000_000).parquet(folder)


def file_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, n_bytes, sha256`` of every Parquet data file in ``folder``.

    Each file is read and hashed by one task; file names and digests are all
    that leave the executors.
    """
    spark.catalog.refreshByPath(folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def row_text(columns: Sequence[str]) -> F.Column:
    """A row's canonical text: values in column order, tab-separated, null as empty."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def row_digest(df: DataFrame) -> str:
    """SHA-256 of the ascending per-row SHA-256 digests joined by newlines.

    Row digests are computed and sorted by Spark; the final SHA-256 is a
    single sequential pass over the sorted digests, streamed partition by
    partition so only one partition is held at a time.
    """
    digests = df.select(F.sha2(row_text(df.columns), 256).alias("d")).orderBy("d")
    h = hashlib.sha256()
    first = True
    for r in digests.toLocalIterator():
        if not first:
            h.update(b"\n")
        h.update(r["d"].encode("ascii"))
        first = False
    return h.hexdigest()


def lineage_record(spark: SparkSession, folder: str, params: Mapping[str, str],
                   lineage_table: str | None = None, release_id: str | None = None) -> DataFrame:
    """One lineage row per data file of the release in ``folder``; appended to ``lineage_table``."""
    release = spark.read.parquet(folder)
    n_rows = release.count()
    digest = row_digest(release)
    rid = release_id or uuid.uuid4().hex
    param_map = F.create_map(*[F.lit(x) for kv in sorted(params.items()) for x in (kv[0], str(kv[1]))])
    record = file_hashes(spark, folder).select(
        F.lit(rid).alias("release_id"), "file_name", "n_bytes", "sha256",
        F.lit(n_rows).cast("bigint").alias("n_rows"), F.lit(digest).alias("row_digest"),
        param_map.alias("params"), F.current_timestamp().alias("recorded_at"),
    )
    if lineage_table:
        record.write.mode("append").parquet(lineage_table)
        return spark.read.schema(LINEAGE_DDL).parquet(lineage_table).filter(F.col("release_id") == rid)
    return record


def integrity_verify(spark: SparkSession, folder: str, lineage: DataFrame) -> DataFrame:
    """Compare a release folder with its lineage: ok, changed, missing or extra per file."""
    recorded = lineage.select("file_name", F.col("sha256").alias("recorded_sha256"))
    actual = file_hashes(spark, folder).select("file_name", F.col("sha256").alias("actual_sha256"))
    both = recorded.join(actual, "file_name", "full_outer")
    status = F.when(F.col("recorded_sha256").isNull(), "extra") \
        .when(F.col("actual_sha256").isNull(), "missing") \
        .when(F.col("recorded_sha256") == F.col("actual_sha256"), "ok").otherwise("changed")
    return both.select("file_name", status.alias("status"), "recorded_sha256", "actual_sha256")


def slicing_params(l_value: int, width: float, groups: Sequence[Sequence[str]]) -> dict[str, str]:
    return {
        "l": str(l_value),
        "interval_width": str(int(width)) if float(width).is_integer() else str(width),
        "groups": "|".join(",".join(g) for g in groups),
    }


def _protected(records: DataFrame, l_value: int, epsilon_global: float, weights: Mapping[str, float] | None,
               width: float, groups: Sequence[Sequence[str]], sensitive: str = privacy.SENSITIVE) -> DataFrame:
    """Records with budgeted noise, masked to intervals, and sliced inside l-diverse buckets."""
    noisy = privacy.dp_budgeted(privacy.sensitivity_classes(records), epsilon_global, weights)
    masked = privacy.interval_mask(noisy, "systolic_bp_dp", width)
    bucketed = privacy.bucket_fallback(masked, l_value, sensitive=sensitive)
    return privacy.slicing(bucketed, l_value, groups, sensitive=sensitive)


WAREHOUSE_GROUPS = (("systolic_masked", "condition_text"), ("procedure_text",))
PROVENANCE_DDL = ("release_id string, table_name string, snapshot_id bigint, schema_version string, source_rows bigint, "
                  "released_rows bigint, params map<string,string>, output_sha256 string, recorded_at timestamp")


def release_provenance(wh: Warehouse, folder: str, lineage_table: str, l_value: int = 3, width: float = 10.0,
                       weights: Mapping[str, float] = privacy.DEFAULT_WEIGHTS,
                       groups: Sequence[Sequence[str]] = WAREHOUSE_GROUPS) -> DataFrame:
    """Release the visible warehouse and record what the release rests on.

    One row per source table: its snapshot, schema and visible rows, with the release's
    parameters, row count and a hash over the hashes of its files.  The rows are appended
    to ``lineage_table``.  ``weights`` are the privacy budgets of the sensitivity classes.
    """
    spark, visible = wh.spark, wh.current_visible()
    records = materialize(events.warehouse_records({t: wh.current_rows(t, visible) for t in TABLE_NAMES}), "records")
    write_release(_protected(records, l_value, 1.0, weights, width, groups, "condition_text"), folder)
    digest = file_hashes(spark, folder).agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list("sha256")), "\n"), 256)).first()[0]
    params = {**slicing_params(l_value, width, groups), "epsilon": ",".join(f"{k}={v}" for k, v in weights.items())}
    schemas = spark.createDataFrame([(t, wh.schema_version(t)) for t in TABLE_NAMES], "table_name string, schema_version string")
    release_id = uuid.uuid4().hex
    rows = catalog.table_counts(wh).join(wh.latest_snapshot(), "table_name", "left").join(schemas, "table_name").select(
        F.lit(release_id).alias("release_id"), "table_name", "snapshot_id", "schema_version",
        F.col("row_count").alias("source_rows"), F.lit(spark.read.parquet(folder).count()).cast("bigint").alias("released_rows"),
        F.create_map(*[F.lit(x) for item in params.items() for x in item]).alias("params"),
        F.lit(digest).alias("output_sha256"), F.current_timestamp().alias("recorded_at"))
    rows.write.mode("append").parquet(lineage_table)
    return spark.read.schema(PROVENANCE_DDL).parquet(lineage_table).filter(F.col("release_id") == release_id)


def privacy_release(records: DataFrame, folder: str, lineage_table: str, l_value: int = 3,
                    epsilon_global: float = 1.0, weights: Mapping[str, float] | None = None,
                    width: float = 10.0, groups: Sequence[Sequence[str]] = privacy.SLICE_GROUPS,
                    n_files: int | None = None) -> DataFrame:
    """Produce a protected release end to end and record its lineage.

    Records are labelled by sensitivity class, their systolic pressure gets
    class-budgeted Laplace noise, the noisy value is masked to an interval,
    buckets fall back when any is below ``l``, and column groups are sliced.
    Fresh secret seeds are drawn for the noise and the permutation and are
    not recorded.  Returns the lineage rows of the written release.
    """
    spark = records.sparkSession
    write_release(_protected(records, l_value, epsilon_global, weights, width, groups), folder, n_files)
    params = slicing_params(l_value, width, groups)
    params.update({"epsilon_global": str(epsilon_global), "noise": "laplace",
                   "weights": ",".join(f"{k}:{v}" for k, v in sorted((weights or privacy.DEFAULT_WEIGHTS).items()))})
    return lineage_record(spark, folder, params, lineage_table)
