"""Merging landed records into the warehouse and repairing what it shows."""

import datetime as dt

from clinlake.plans import repair
from clinlake.session import new_scratch_dir
from clinlake.sources.warehouse import Warehouse
from clinlake.spec import table_spec
from helpers import bundle, landing, ref, uid


def _patient(n, **more):
    return {"resourceType": "Patient", "id": uid(n), "birthDate": "1980-02-03", "gender": "female", **more}


def _visit(n, patient, day=1):
    return {"resourceType": "Encounter", "id": f"v{n}", "subject": ref(uid(patient)), "period": {"start": f"2026-01-{day:02}T08:00:00Z"}}


def _rows(spark, table, *rows):
    """Rows of ``table`` given by their named columns; the others are null."""
    spec = table_spec(table)
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.ddl)


def _log_size(wh):
    return wh.log().count()


def test_merge_shows_the_newest_good_copy_of_each_record_once(spark):
    early, late = dt.datetime(2026, 1, 1, 3), dt.datetime(2026, 1, 2, 3)
    files = landing(spark, [  # made up for this test, with a wrong gender, a visit without a patient and a broken file
        ("in/2026-01-02/b.json", bundle(_patient(1, gender="male"), _patient(3, gender="x"), _visit(1, 1, 2), _visit(1, 1, 3)), late),
        ("in/2026-01-01/a.json", bundle(_patient(1), _patient(2), _patient(3), {**_visit(2, 1), "subject": None}), early),
        ("in/2026-01-01/z.json", '{"entry": [', early)])
    wh = Warehouse(spark, new_scratch_dir(spark, "test-merge"))
    old = [dict(patient_id=uid(n), last_name="Old", file_source="in/2025-12-01/o.json") for n in (1, 1, 9)]
    wh.append("patients", _rows(spark, "patients", *old), "2025-12-01")
    wh.append("patients", _rows(spark, "patients", dict(patient_id=uid(2), file_source="in/2025-12-02/o.json")), "2025-12-02")
    before = wh.current_snapshot_id("patients")

    report = {(r.file_path[14:15], r.entry_index): (r.table_name, r.record_id, r.status, r.failed_checks)
              for r in repair.landing_merge(wh, files).collect()}
    assert report == {
        ("b", 0): ("patients", uid(1), "loaded", []), ("b", 1): ("patients", uid(3), "quarantined", ["in_set gender"]),
        ("b", 2): ("encounters", "v1", "superseded", []), ("b", 3): ("encounters", "v1", "loaded", []),
        ("a", 0): ("patients", uid(1), "superseded", []), ("a", 1): ("patients", uid(2), "loaded", []),
        ("a", 2): ("patients", uid(3), "loaded", []), ("a", 3): ("encounters", "v2", "quarantined", ["not_null patient_id"])}
    shown = sorted((r.patient_id, r.gender, r.last_name) for r in wh.current_rows("patients").collect())
    assert shown == [(uid(1), "male", None), (uid(2), "female", None), (uid(3), "female", None), (uid(9), None, "Old")]
    assert [r.period_start.day for r in wh.current_rows("encounters").collect()] == [3]
    assert wh.read_as_of("patients", before).count() == 4
    held = spark.read.parquet(f"{wh.root}/quarantine")
    assert held.count() == 2 and held.filter("resource_json like '%\"x\"%'").count() == 1
    assert spark.read.parquet(f"{wh.root}/ingest_unreadable").count() == 1

    commits = _log_size(wh)
    again = repair.landing_merge(wh, files).collect()
    assert len(again) == 8 and {(r.file_path[14:15], r.entry_index): tuple(r)[2:] for r in again} == report
    assert _log_size(wh) == commits == 4
    assert spark.read.parquet(f"{wh.root}/quarantine").count() == 2


def test_repair_leaves_one_row_per_id_with_its_patient(spark):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-repair"))

    def at(day, **row):
        return {**row, "file_source": f"in/2026-01-{day:02}/a.json"}

    wh.append("patients", _rows(spark, "patients", at(1, patient_id="p"), at(1, patient_id="p"), at(1, patient_id=None), at(1, patient_id="q")), "2026-01-01")
    visits = {
        1: [at(1, encounter_id="a", patient_id="p", status="old"), at(1, encounter_id="b", patient_id="p")],
        2: [at(2, encounter_id="a", patient_id="p", status="new"), at(2, encounter_id="a", patient_id="p", status="new"),
            at(2, encounter_id="a", patient_id="gone"), at(2, encounter_id=None, patient_id=None)],
        3: [at(3, encounter_id="c", patient_id="q"), at(3, encounter_id="A", patient_id="q")],
    }
    for day, rows in visits.items():
        wh.append("encounters", _rows(spark, "encounters", *rows), f"2026-01-{day:02}")
    before = wh.current_snapshot_id("encounters")
    report = {r.table_name: tuple(r)[1:] for r in repair.warehouse_repair(wh).collect()}
    assert report == {"patients": (4, 1, 0, 1, 2), "encounters": (8, 1, 1, 2, 4),
                      "conditions": (0,) * 5, "observations": (0,) * 5, "procedures": (0,) * 5}
    assert sorted(r.patient_id for r in wh.current_rows("patients").collect()) == ["p", "q"]
    shown = sorted((r.encounter_id, r.status or "") for r in wh.current_rows("encounters").collect())
    assert shown == [("A", ""), ("a", "new"), ("b", ""), ("c", "")]
    assert wh.read_as_of("encounters", before).count() == 8
    changed = wh.log().filter("operation = 'overwrite' and table_name = 'encounters'").first()["replaces"]
    assert sorted(key[:10] for key in changed) == ["2026-01-01", "2026-01-02"]  # the sound load stays as it is
    commits = _log_size(wh)
    assert all(r.rows_before == r.rows_after for r in repair.warehouse_repair(wh).collect()) and _log_size(wh) == commits


def _sizes_written(monkeypatch):
    """Rows of each intermediate result that the module writes from now on, by purpose."""
    sizes, write = {}, repair.materialize

    def counted(rows, purpose):
        rows = write(rows, purpose)
        sizes[purpose] = max(sizes.get(purpose, 0), rows.count())
        return rows

    monkeypatch.setattr(repair, "materialize", counted)
    return sizes


def test_repair_leaves_sound_rows_out_of_its_search(spark, monkeypatch):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-repair-size"))
    source = {"file_source": "in/2026-01-01/a.json"}
    wh.append("patients", _rows(spark, "patients", dict(patient_id="p", **source)), "2026-01-01")
    visits = [dict(encounter_id=f"v{n % 600}", patient_id="p" if n else "gone", **source) for n in range(602)]
    wh.append("encounters", _rows(spark, "encounters", *visits), "2026-01-01")
    sizes = _sizes_written(monkeypatch)
    report = {r.table_name: tuple(r)[1:] for r in repair.warehouse_repair(wh).collect()}
    assert report["encounters"] == (602, 0, 1, 1, 600)
    assert wh.current_rows("encounters").distinct().count() == wh.current_rows("encounters").count() == 600
    assert max(sizes.values()) < 30


def test_merge_compares_only_shown_rows_whose_id_comes_in(spark, monkeypatch):
    wh = Warehouse(spark, new_scratch_dir(spark, "test-merge-size"))
    old = [dict(patient_id=uid(n), file_source="in/2025-12-01/o.json") for n in range(600)]
    wh.append("patients", _rows(spark, "patients", *old), "2025-12-01")
    files = landing(spark, [("in/2026-01-01/a.json", bundle(_patient(1), _patient(2, gender="x")))])  # made up, with a wrong gender
    sizes = _sizes_written(monkeypatch)
    assert sorted(r.status for r in repair.landing_merge(wh, files).collect()) == ["loaded", "quarantined"]
    assert wh.current_rows("patients").count() == 600
    assert sizes["merge-met"] == 1 and max(sizes.values()) < 30
    assert '"x"' in spark.read.parquet(f"{wh.root}/quarantine").first()["resource_json"]
