"""Load-log visibility: appends, deletes, rollbacks, as-of reads and reruns."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from clinlake.operators import quality
from clinlake.plans import ingest
from clinlake.session import new_scratch_dir
from clinlake.sources import bundles
from clinlake.sources import warehouse as wh_mod
from clinlake.sources.warehouse import Warehouse
from clinlake.testing import diff_summary, duckdb_rows, normalize_rows
from helpers import bundle, landing, ref, uid


def _patient(n, gender="female"):
    return {"resourceType": "Patient", "id": uid(n), "birthDate": "1980-01-01", "gender": gender}


def _batch(spark, day, *res):
    path = f"s3a://landing-zone/incoming/{day}/{uuid.uuid4().hex}.json"
    return bundles.bundle_resources(landing(spark, [(path, bundle(*res))]))


def _patients_batch(spark, day, *ids):
    from clinlake.operators import flatten

    return flatten.flatten_table(_batch(spark, day, *[_patient(i) for i in ids]), "patients")


def _ids(df):
    return sorted(r.patient_id for r in df.collect())


def test_append_rollback_delete_and_as_of(spark):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-wh"))
    assert wh.current_rows("patients").count() == 0
    s1 = wh.append("patients", _patients_batch(spark, "2026-01-01", 1, 2), "2026-01-01")
    s2 = wh.append("patients", _patients_batch(spark, "2026-01-02", 3), "2026-01-02")
    assert _ids(wh.current_rows("patients")) == [uid(1), uid(2), uid(3)]
    assert wh.append("patients", _patients_batch(spark, "2026-01-03").limit(0), "2026-01-03") is None
    wh.rollback("patients", s1["snapshot_id"])
    assert _ids(wh.current_rows("patients")) == [uid(1), uid(2)]
    # A second rollback in a row targets the other snapshot.
    wh.rollback("patients", s2["snapshot_id"])
    assert _ids(wh.current_rows("patients")) == [uid(1), uid(2), uid(3)]
    wh.delete_date("patients", "2026-01-01")
    assert _ids(wh.current_rows("patients")) == [uid(3)]
    assert _ids(wh.read_as_of("patients", s1["snapshot_id"])) == [uid(1), uid(2)]
    with pytest.raises(ValueError):
        wh.read_as_of("patients", 12345)
    with pytest.raises(ValueError):
        wh.rollback("encounters", s1["snapshot_id"])
    hist = wh.snapshot_history().filter(F.col("table_name") == "patients").orderBy("position").collect()
    assert [r.operation for r in hist] == ["delete", "rollback", "rollback", "append", "append"]
    assert all(r.n_snapshots == 5 for r in hist)


def test_daily_ingest_gate_and_retry(spark):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-ingest"))
    day = "2026-02-01"
    good = _patient(1)
    enc = {"resourceType": "Encounter", "id": uid(10), "subject": ref(uid(1)),
           "period": {"start": "2026-02-01T10:00:00Z"}}
    bad_cond = {"resourceType": "Condition", "id": uid(20), "subject": ref(uid(1))}  # no text: fails its suite
    land = landing(spark, [(f"s3a://landing-zone/incoming/{day}/a.json", bundle(good, enc, bad_cond)),
                           # A truncated file, made up for the test.
                           (f"s3a://landing-zone/incoming/{day}/b.json", '{"entry": [')])
    first = {r.table_name: (r.batch_rows, r.status) for r in ingest.daily_ingest(wh, land, day).collect()}
    assert first == {"patients": (1, "loaded"), "encounters": (1, "loaded"), "conditions": (1, "failed"),
                     "observations": (None, "not_run"), "procedures": (None, "not_run")}
    second = {r.table_name: r.status for r in ingest.daily_ingest(wh, land, day).collect()}
    assert second == {"patients": "loaded", "encounters": "loaded", "conditions": "failed",
                      "observations": "not_run", "procedures": "not_run"}
    assert wh.current_rows("patients").count() == 1
    assert wh.current_rows("encounters").count() == 1
    assert wh.current_rows("conditions").count() == 0
    appends = wh.log().filter(F.col("operation") == "append").groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in appends} == {"patients": 1, "encounters": 1}
    unreadable = spark.read.parquet(f"{wh.root}/ingest_unreadable").collect()
    assert [r.file_path.split("/")[-1] for r in unreadable] == ["b.json"]


def test_current_rows_match_reference_sql(spark, sf001):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-oracle"), base=sf001)
    for table in ("encounters", "observations"):
        got = normalize_rows(wh.current_rows(table).collect())
        exp = normalize_rows(duckdb_rows(sf001, wh_mod.current_rows_sql(table)))
        assert got == exp, diff_summary(exp, got)


def test_latest_snapshot_and_history_match_reference_sql(spark, sf001):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-oracle"), base=sf001)
    assert normalize_rows(wh.latest_snapshot().collect()) == normalize_rows(duckdb_rows(sf001, wh_mod.LATEST_SNAPSHOT_SQL))
    assert normalize_rows(wh.snapshot_history().collect()) == normalize_rows(duckdb_rows(sf001, wh_mod.SNAPSHOT_HISTORY_SQL))


def test_quality_counts_injected_faults(spark):
    # Made-up rows with deliberate faults for the checks to find.
    rows = [(uid(1), dt.date(1990, 1, 1), "male"), (uid(2)[:-1], dt.date(1990, 1, 1), "M"),
            (None, None, None), ("", dt.date(1990, 1, 1), "female")]
    df = spark.createDataFrame(rows, "patient_id string, birth_date date, gender string")
    nn = quality.expect_not_null(df, "patients", "patient_id").first()
    assert (nn.element_count, nn.unexpected_count, nn.success) == (4, 1, False)
    ins = quality.expect_in_set(df, "patients", "gender", ["male", "female", "other", "unknown"]).first()
    assert (ins.element_count, ins.unexpected_count) == (3, 1)
    ln = quality.expect_length(df, "patients", "patient_id", 36, 36).first()
    assert (ln.element_count, ln.unexpected_count) == (3, 2)
    suite = {(r.check, r.column_name): r.unexpected_count for r in quality.validate_table(df.withColumn("x", F.lit(1)), "patients").collect()}
    assert suite == {("not_null", "patient_id"): 1, ("not_null", "birth_date"): 1, ("in_set", "gender"): 1, ("length", "patient_id"): 2}
    report = quality.validation_report({"patients": df, "encounters": spark.createDataFrame(
        [], "encounter_id string, patient_id string, period_start timestamp")}).collect()
    assert [(r.table_name, r.checks_failed, r.status) for r in report] == [("patients", 4, "FAILED"), ("encounters", 0, "PASSED")]


def test_init_storage_creates_typed_empty_tables(spark):
    root = new_scratch_dir(spark, "test-init")
    wh = Warehouse(spark, root).init_storage()
    for table in ("patients", "encounters", "conditions", "observations", "procedures"):
        df = wh.current_rows(table)
        assert df.count() == 0
        assert df.schema == wh.stored(table).drop("load_key").schema
    assert wh.log().count() == 0
    s1 = wh.append("patients", _patients_batch(spark, "2026-03-01", 7), "2026-03-01")
    assert s1["parent_id"] is None
    Warehouse(spark, root).init_storage()
    assert _ids(wh.current_rows("patients")) == [uid(7)]
