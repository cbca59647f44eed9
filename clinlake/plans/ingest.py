"""Daily load: flatten a landing date's bundles, validate each table, publish in order.

For each of the five tables, in load order:

1. If the table already shows a load of this date, report ``loaded`` and write
   nothing (a rerun never duplicates published rows).  Files that the
   incremental ingest has loaded already are left out as well.
2. Write the flattened batch as an unpublished load, then compute the row
   count and every check of the table's suite in one aggregate over the
   written files.  The batch is evaluated once, and the checks see exactly
   the rows that would be published.
3. An empty batch is ``skipped_empty``; a passing batch is published by its
   log row (``loaded``); the first failing batch stays invisible (``failed``)
   and later tables are ``not_run``.

The day's bundles are parsed once and written out, so the five flatteners do
not each parse the JSON again.  Unreadable bundle files are recorded in the
warehouse's ``ingest_unreadable`` table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.parsing import load_key_of_source
from clinlake.operators import flatten, quality
from clinlake.session import materialize
from clinlake.sources import bundles as bundle_source
from clinlake.sources.storage import path_exists
from clinlake.sources.warehouse import Warehouse
from clinlake.spec import TABLE_NAMES, Check, table_spec

log = logging.getLogger(__name__)

REPORT_DDL = "table_name string, batch_rows bigint, status string"
BACKFILL_DDL = f"landing_date date, {REPORT_DDL}, failed_checks array<string>, bad_rows bigint"


def published_loads(wh: Warehouse) -> set[tuple[str, str]]:
    """Tables and landing dates whose load the table's current snapshot shows."""
    rows = wh.current_visible().filter("load_date is not null").select("table_name", "load_date").distinct().collect()
    return {(r["table_name"], r["load_date"]) for r in rows}


def failed_checks(suite: Sequence[Check], metrics: Mapping[str, int]) -> list[str]:
    """Check and column of each check with offending rows in ``metrics`` (from ``suite_aggregates``)."""
    return sorted(f"{check.kind} {check.column}" for i, check in enumerate(suite) if metrics.get(f"_c{i}"))


def load_batch(wh: Warehouse, resources: DataFrame, landing_date: str | None, already: set[str] | None = None,
               load_tag: str | None = None, dates: Sequence[str] = ()) -> list[tuple[str, int | None, str]]:
    """Validate and publish one batch of resources into the five tables, in order.

    Rows of files that a table already shows are neither checked nor written again.  ``dates`` are
    the landing dates of the files, where the batch isn't a single ``landing_date``.
    """
    already = already or set()
    report: list[tuple[str, int | None, str]] = []
    stopped = False
    for table in TABLE_NAMES:
        if stopped:
            report.append((table, None, "not_run"))
            continue
        spec = table_spec(table)
        batch = flatten.flatten_table(resources, table)
        if table in already:
            report.append((table, batch.count(), "loaded"))
            continue
        fresh = wh.without_loaded_files(table, batch, dates or [landing_date])
        shown = 0 if fresh is None else batch.count() - fresh.count()
        batch = batch if fresh is None else fresh
        key = f"{load_tag or landing_date or 'batch'}~{uuid.uuid4().hex}"
        batch.withColumn("load_id", F.lit(key)).write.mode("append") \
            .partitionBy("load_id").parquet(wh.table_dir(table))
        written = f"{wh.table_dir(table)}/load_id={key}"
        metrics = {}
        if path_exists(batch.sparkSession, written):
            metrics = batch.sparkSession.read.schema(spec.ddl).parquet(written) \
                .agg(*quality.suite_aggregates(spec.suite)).first().asDict()
        rows = int(metrics.get("_rows") or 0)
        failed = failed_checks(spec.suite, metrics)
        if rows == 0:
            report.append((table, shown, "loaded" if shown else "skipped_empty"))
        elif failed:
            log.error("%s was not loaded; failed checks: %s", table, ", ".join(failed))
            report.append((table, shown + rows, "failed"))
            stopped = True
        else:
            wh.publish_load(table, key, landing_date)
            report.append((table, shown + rows, "loaded"))
    return report


def daily_ingest(wh: Warehouse, landing: DataFrame, landing_date: str) -> DataFrame:
    """Load one landing date into the warehouse; one report row per table."""
    spark = landing.sparkSession
    day = landing.filter(F.col("landing_date") == F.lit(landing_date).cast("date"))
    # One partition per landing date, replaced on a rerun of that date.
    unreadable = bundle_source.unreadable_bundles(day).drop("landing_date")
    unreadable.write.mode("overwrite").parquet(f"{wh.root}/ingest_unreadable/landing_date={landing_date}")
    resources = materialize(bundle_source.bundle_resources(day), "ingest-resources")
    report = load_batch(wh, resources, landing_date, {t for t, day in published_loads(wh) if day == landing_date})
    return spark.createDataFrame(report, REPORT_DDL)


def landing_backfill(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Load every landing date as :func:`daily_ingest` would; one report row per date and table.

    A failed date stops its own later tables, never another date.  So each table takes all dates
    together: one pass checks them, one write stores those that pass, and the log gets a row for
    each in the order of the dates.  Files must lie in a folder named by their date.  The report
    names the failed checks and counts the rows that break any.
    """
    spark = landing.sparkSession
    landing = materialize(landing, "landing")
    days = [r[0] for r in landing.select(F.date_format("landing_date", "yyyy-MM-dd")).distinct().collect()]
    bundle_source.unreadable_bundles(landing).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("landing_date").parquet(f"{wh.root}/ingest_unreadable")
    resources = materialize(bundle_source.bundle_resources(landing), "ingest-resources")
    published, run, stopped, report = published_loads(wh), uuid.uuid4().hex, set(), []
    for table in TABLE_NAMES:
        suite = table_spec(table).suite
        batch = flatten.flatten_table(resources, table).withColumn("_day", load_key_of_source("file_source"))
        broken = F.greatest(F.lit(False), *[quality.unexpected(c) for c in suite])
        found = {r["_day"]: r.asDict() for r in batch.groupBy("_day").agg(
            *quality.suite_aggregates(suite), F.count_if(broken).alias("_bad")).collect()}
        passed = {}
        for day in days:
            metrics = found.get(day, {"_rows": 0})
            failed, bad, rows = [], 0, metrics["_rows"]
            if day in stopped:
                status, rows = "not_run", None
            elif (table, day) in published:
                status = "loaded"
            elif not rows:
                status = "skipped_empty"
            elif failed := failed_checks(suite, metrics):
                status, bad = "failed", metrics["_bad"]
                stopped.add(day)
            else:
                status, passed[day] = "loaded", f"{day}~{run}"
            report.append((dt.date.fromisoformat(day), table, rows, status, failed, bad))
        if passed:
            batch = batch.filter(F.col("_day").isin(list(passed)))
            fresh = wh.without_loaded_files(table, batch, list(passed))
            (batch if fresh is None else fresh).withColumn("load_id", F.concat("_day", F.lit(f"~{run}"))) \
                .drop("_day").write.mode("append").partitionBy("load_id").parquet(wh.table_dir(table))
            wh.publish_loads(table, passed)
    return spark.createDataFrame(report, BACKFILL_DDL)


def any_failed(report: DataFrame) -> bool:
    return report.filter(F.col("status") == "failed").limit(1).count() > 0


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m clinlake.plans.ingest --landing PATH --warehouse DIR --date YYYY-MM-DD``."""
    import argparse

    from clinlake.session import build_session

    parser = argparse.ArgumentParser(description="Load one landing date into the warehouse.")
    parser.add_argument("--landing", required=True, help="landing-zone table (Parquet), or with --json a folder")
    parser.add_argument("--json", action="store_true", help="the landing zone has a folder of JSON files per date")
    parser.add_argument("--warehouse", required=True, help="warehouse folder")
    parser.add_argument("--base", default=None, help="folder of earlier stored tables, if any")
    parser.add_argument("--date", help="landing date; without it all dates are loaded")
    args = parser.parse_args(argv)
    spark = build_session(app_name="clinlake-daily-ingest")
    wh = Warehouse(spark, args.warehouse, base=args.base)
    if args.json:
        landing = bundle_source.read_landing_files(spark, f"{args.landing}/{args.date}" if args.date else args.landing)
    else:
        landing = bundle_source.read_landing_table(spark, args.landing)
    report = daily_ingest(wh, landing, args.date) if args.date else landing_backfill(wh, landing)
    report.show(truncate=False)
    return 1 if any_failed(report) else 0


if __name__ == "__main__":
    raise SystemExit(main())


def daily_ingest_sql(landing_date: str) -> str:
    """Reference SQL (DuckDB) for the report of a first load of ``landing_date``.

    Each table's batch is its flattened rows of that date's bundles; the
    first non-empty batch with a failed check stops the load.  It equals the
    report of a rerun, which finds the same tables loaded, failed and not run.
    """
    day = f"(SELECT * FROM bundles WHERE landing_date = DATE '{landing_date}')"
    parts = []
    for order, table in enumerate(TABLE_NAMES):
        spec = table_spec(table)
        batch = flatten.FLATTEN_SQL[table].replace("FROM bundles", f"FROM {day}")
        parts.append(f"SELECT {order} AS ord, '{table}' AS table_name, count(*) AS batch_rows, "
                     f"({quality.failed_checks_sql(spec.suite)}) > 0 AS failed FROM ({batch})")
    steps = " UNION ALL ".join(parts)
    return f"""
WITH steps AS ({steps}),
ordered AS (
  SELECT *, coalesce(bool_or(failed AND batch_rows > 0) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
  FROM steps
)
SELECT table_name, CASE WHEN stopped THEN NULL ELSE batch_rows END AS batch_rows,
       CASE WHEN stopped THEN 'not_run' WHEN batch_rows = 0 THEN 'skipped_empty'
            WHEN failed THEN 'failed' ELSE 'loaded' END AS status
FROM ordered"""
