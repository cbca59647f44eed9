"""Landed files are ingested once, and partition columns read back as written."""

import json

from clinlake.plans import ingest
from clinlake.session import new_scratch_dir
from clinlake.sources import writers
from clinlake.sources.warehouse import Warehouse
from clinlake.streaming import incremental
from helpers import bundle, landing, uid


def test_json_files_are_loaded_once_across_restarts(spark, data_root, tmp_path):
    day = tmp_path / "landing" / "2026-02-01"
    day.mkdir(parents=True)
    root = new_scratch_dir(spark, "test-landing")
    wh = Warehouse(spark, f"{root}/warehouse", base=f"{data_root}/sf0.001")

    def run():
        stream = incremental.landing_files_stream(spark, str(tmp_path / "landing"))
        incremental.run_incremental_ingest(stream, wh, f"{root}/checkpoint", f"{root}/inventory")
        return sorted((r.file_path[-6:], r.readable, r.n_resources)
                      for r in incremental.read_inventory(spark, f"{root}/inventory").collect())

    # Made up for the test: one bundle, then a damaged file.
    bundle = {"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Device", "id": "d"}}]}
    (day / "a.json").write_text(json.dumps(bundle))
    assert run() == [("a.json", True, 1)]
    (day / "b.json").write_text('{"entry": [')
    expected = [("a.json", True, 1), ("b.json", False, 0)]
    assert run() == expected
    assert run() == expected


def test_partition_columns_keep_empty_text(spark):
    values = ["", None, "~", "~x", "a/b=c", "plain"]
    path = new_scratch_dir(spark, "test-partitions")
    writers.write_partitioned(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), path, ["v"])
    back = writers.read_partitioned(spark, path, "i int, v string", ["v"])
    assert [r.v for r in back.orderBy("i").collect()] == values
    only = back.filter("v = ''")
    assert [r.i for r in only.collect()] == [0]
    assert "PartitionFilters: []" not in only._jdf.queryExecution().executedPlan().toString()


def _patients(*numbers):
    return bundle(*[{"resourceType": "Patient", "id": uid(n), "birthDate": "1970-05-06", "gender": "male"} for n in numbers])


def _streamed(spark, root, wh, files):
    """Add files to the landing table and take in what is new."""
    landing(spark, files).write.mode("append").parquet(f"{root}/landing")
    incremental.run_incremental_ingest(incremental.landing_table_stream(spark, f"{root}/landing"), wh,
                                       f"{root}/checkpoint", f"{root}/inventory")


def test_streamed_and_daily_loads_see_each_other(spark):
    root = new_scratch_dir(spark, "test-both")
    wh = Warehouse(spark, f"{root}/warehouse")
    first, second = ("x/2026-03-01/a.json", _patients(1)), ("x/2026-03-01/b.json", _patients(2, 3))
    other = ("x/2026-03-02/c.json", _patients(4))
    _streamed(spark, root, wh, [first, other])
    day = landing(spark, [first, second])
    for _ in range(2):
        report = ingest.daily_ingest(wh, day, "2026-03-01").collect()
        assert tuple(report[0]) == ("patients", 3, "loaded")
        assert sorted(r.patient_id for r in wh.current_rows("patients").collect()) == [uid(n) for n in (1, 2, 3, 4)]
    _streamed(spark, root, wh, [second, first])  # one is new to the stream, one comes again in a second table file
    assert wh.current_rows("patients").count() == 4
    assert incremental.read_inventory(spark, f"{root}/inventory").count() == 3


def test_delete_reaches_rows_of_mixed_loads(spark):
    root = new_scratch_dir(spark, "test-delete")
    wh = Warehouse(spark, f"{root}/warehouse")
    _streamed(spark, root, wh, [("x/2026-03-01/a.json", _patients(1, 2)), ("x/2026-03-02/b.json", _patients(3))])
    ingest.daily_ingest(wh, landing(spark, [("x/2026-03-01/c.json", _patients(4))]), "2026-03-01").collect()
    before = wh.current_snapshot_id("patients")
    row = wh.delete_date("patients", "2026-03-01")
    assert row["parent_id"] == before and row["operation"] == "delete"
    assert [r.patient_id for r in wh.current_rows("patients").collect()] == [uid(3)]
    assert wh.read_as_of("patients", before).count() == 4
    wh.rollback("patients", before)
    assert wh.current_rows("patients").count() == 4
