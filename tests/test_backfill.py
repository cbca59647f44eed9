"""Loading a landing folder of JSON files date by date, and the validation command's exit status."""

from clinlake.plans import ingest, validate
from clinlake.session import new_scratch_dir
from clinlake.sources.bundles import read_landing_files
from clinlake.sources.warehouse import Warehouse
from helpers import bundle, ref, uid


def _patient(n, **more):
    return {"resourceType": "Patient", "id": uid(n), "birthDate": "1980-02-03", "gender": "female", **more}


def test_backfill_loads_sound_dates_and_names_failed_checks(spark, tmp_path):
    visit = {"resourceType": "Encounter", "id": uid(9), "subject": ref(uid(1)), "period": {"start": "2026-01-01T08:00:00Z"}}
    files = {  # made up for this test, with one wrong gender, one missing birth date and one broken file
        "2026-01-01/a.json": bundle(_patient(1), visit),
        "2026-01-02/b.json": bundle(_patient(2, gender="x", birthDate=None), _patient(3, gender="x"), _patient(4), visit),
        "2026-01-03/c.json": '{"entry": [',
        "2026-01-04/d.json": bundle(_patient(1)),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    wh = Warehouse(spark, new_scratch_dir(spark, "test-backfill"))
    report = ingest.landing_backfill(wh, read_landing_files(spark, str(tmp_path))).collect()
    rows = {(r.landing_date.day, r.table_name): tuple(r)[2:] for r in report}
    assert len(report) == len(rows) == 20
    assert rows[1, "patients"] == rows[1, "encounters"] == rows[4, "patients"] == (1, "loaded", [], 0)
    assert rows[2, "patients"] == (3, "failed", ["in_set gender", "not_null birth_date"], 2)
    assert rows[2, "encounters"] == (None, "not_run", [], 0)
    assert rows[3, "patients"] == rows[1, "procedures"] == (0, "skipped_empty", [], 0)
    assert wh.current_rows("patients").count() == 2 and wh.current_rows("encounters").count() == 1
    history = wh.log().filter("table_name = 'patients'").orderBy("committed_at").collect()
    assert [r.landing_date.day for r in history] == [1, 4] and history[1].parent_id == history[0].snapshot_id

    again = ingest.landing_backfill(wh, read_landing_files(spark, str(tmp_path))).collect()
    assert sorted(again) == sorted(report) and wh.log().count() == 3
    assert spark.read.parquet(f"{wh.root}/ingest_unreadable").count() == 1


def test_validation_exit_status(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(validate, "build_session", lambda: spark)
    assert validate.main(["--data", str(tmp_path)]) == 0  # nothing stored, nothing wrong
    rows = spark.createDataFrame([("passed", "PASSED"), ("broken", "FAILED")], "table_name string, status string")
    monkeypatch.setattr(validate.jobs, "validation_report", lambda *_: rows)
    assert validate.main(["--data", str(tmp_path)]) == 1
