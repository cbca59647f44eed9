"""Flattening of FHIR bundles: parity cases and dirty-input rules.

All bundles here are made up for the tests; names, ids and places are invented.
"""

import datetime as dt

from clinlake.functions.parsing import parse_calendar_date, parse_instant
from clinlake.operators import flatten
from clinlake.sources import bundles
from helpers import bundle, landing, ref

PATH = "s3a://landing-zone/incoming/2026-01-15/test.json"

PATIENT_1 = {
    "resourceType": "Patient", "id": "lighthouse-7", "birthDate": "1961-11-02", "gender": "female",
    "identifier": [{"value": "K-90417"}, {"value": "old-3"}], "maritalStatus": {"text": "Never married"},
    "name": [{"use": "maiden", "family": "Orvälä", "given": ["Tuuli"]}, {"family": "Later", "given": ["Other"]}],
    "address": [{"line": ["9 Quay"], "city": "Port Ember", "state": "QX", "postalCode": "77-410"}],
}
PATIENT_2 = {"resourceType": "Patient", "id": "harbour-2", "birthDate": "1934-02", "deceasedDateTime": "2019-05-06T07:08:09Z"}
ENCOUNTER = {"resourceType": "Encounter", "id": "visit-31", "status": "in-progress", "class": {"code": "IMP"},
             "subject": ref("lighthouse-7"), "period": {"start": "2025-09-03T22:15:00+02:00", "end": "2025-09-05"}}
CONDITION = {"resourceType": "Condition", "id": "finding-8", "subject": ref("lighthouse-7"), "encounter": ref("visit-31"),
             "clinicalStatus": {"coding": [{"code": "remission"}]}, "code": {"text": "Sea legs"}}
MEASURED = {"resourceType": "Observation", "id": "reading-1", "subject": ref("lighthouse-7"), "code": {"text": "Grip strength"},
            "valueQuantity": {"value": 31.5, "unit": "kgf"}, "effectiveDateTime": "2025-09-04"}
CODED = {"resourceType": "Observation", "id": "reading-2", "subject": ref("lighthouse-7"), "encounter": ref("visit-31"),
         "code": {"text": "Eye colour"}, "valueCodeableConcept": {"coding": [{"code": "EC-4"}, {"code": "EC-5"}]}}
PROCEDURE = {"resourceType": "Procedure", "id": "act-12", "subject": ref("harbour-2"), "code": {"text": "Splinting"},
             "performedPeriod": {"start": "2025-12"}}
ORGANIZATION = {"resourceType": "Organization", "id": "org-5", "name": "Tidewater Clinic"}


def _resources(spark, *res, extra=()):
    land = landing(spark, [(PATH, bundle(*res))] + list(extra))
    return bundles.bundle_resources(land)


def _only_row(spark, table, *resources):
    row, = flatten.flatten_table(_resources(spark, ORGANIZATION, *resources), table).collect()
    return tuple(row)


def test_every_table_takes_its_fields(spark):
    assert _only_row(spark, "patients", PATIENT_1, ENCOUNTER) == (
        "lighthouse-7", dt.date(1961, 11, 2), None, "Tuuli", "Orvälä", "female", "Port Ember", "QX", "77-410",
        "Never married", "K-90417", PATH)
    assert _only_row(spark, "patients", PATIENT_2)[:3] == ("harbour-2", dt.date(1934, 2, 1), dt.date(2019, 5, 6))
    assert _only_row(spark, "encounters", ENCOUNTER) == (
        "visit-31", "lighthouse-7", "in-progress", "IMP", None, dt.datetime(2025, 9, 3, 20, 15), dt.datetime(2025, 9, 5), PATH)
    assert _only_row(spark, "conditions", CONDITION) == ("finding-8", "lighthouse-7", "visit-31", "remission", "Sea legs", PATH)
    assert _only_row(spark, "observations", MEASURED) == (
        "reading-1", "lighthouse-7", None, "Grip strength", "31.5", "kgf", dt.datetime(2025, 9, 4), PATH)
    assert _only_row(spark, "observations", CODED)[4:7] == ("EC-4", None, None)
    assert _only_row(spark, "procedures", PROCEDURE) == ("act-12", "harbour-2", "Splinting", dt.datetime(2025, 12, 1), PATH)


def test_other_texts_are_no_times(spark):
    texts = ["12:30", "2020-1-1", "2020-01-01 garbage", "2020-01-01T10:00:00", "2020-01-01T10:00:00Z", "2020-13", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t"), parse_calendar_date("t")).collect()
    assert [r[0] for r in rows] == [None] * 4 + [dt.datetime(2020, 1, 1, 10)] + [None] * 2
    assert [r[1] for r in rows] == [None] * 3 + [dt.date(2020, 1, 1)] * 2 + [None] * 2


def test_dirty_values(spark):
    odd = {"resourceType": "Patient", "id": "p9", "birthDate": "1985", "deceasedDateTime": "2020-12-31T23:30:00-05:00",
           "name": [], "address": [], "identifier": []}
    enc = {"resourceType": "Encounter", "id": "e9", "subject": {"reference": "Patient/1"},
           "period": {"start": "2020-12-31T23:30:00-05:00", "end": "x"}}
    obs = {"resourceType": "Observation", "id": "o9", "subject": ref("p9"), "valueQuantity": {"value": 120.50},
           "effectiveDateTime": "2021-03"}
    res = _resources(spark, odd, enc, obs)
    p = flatten.flatten_table(res, "patients").first()
    assert p.birth_date == dt.date(1985, 1, 1)
    assert p.death_date == dt.date(2020, 12, 31)
    assert (p.first_name, p.last_name, p.address_city, p.mrn) == (None, None, None, None)
    e = flatten.flatten_table(res, "encounters").first()
    assert e.patient_id is None
    assert e.period_start == dt.datetime(2021, 1, 1, 4, 30)
    assert e.period_end is None
    o = flatten.flatten_table(res, "observations").first()
    assert float(o.value) == 120.5
    assert o.effective_date == dt.datetime(2021, 3, 1)


def test_unreadable_and_empty_bundles(spark):
    files = [
        ("s3a://landing-zone/incoming/2026-01-15/good.json", bundle(PATIENT_1)),
        ("s3a://landing-zone/incoming/2026-01-15/empty.json", '{"resourceType": "Bundle", "entry": []}'),
        ("s3a://landing-zone/incoming/2026-01-15/no_entry.json", '{"resourceType": "Bundle"}'),
        ("s3a://landing-zone/incoming/2026-01-15/truncated.json", '{"resourceType": "Bundle", "entry": [{"resource": {"id"'),
        ("s3a://landing-zone/incoming/2026-01-15/array.json", "[1, 2]"),
        ("s3a://landing-zone/incoming/2026-01-15/more.json", '{"entry": []} trailing'),
        ("s3a://landing-zone/incoming/2026-01-15/closed.json", '{"entry": []}]} trailing'),
        ("s3a://landing-zone/incoming/2026-01-15/sealed.json", '{"entry": []}],"seal":1} trailing'),
        ("s3a://landing-zone/incoming/2026-01-15/listed.json", '{"entry": 1}] trailing'),
        ("s3a://landing-zone/incoming/2026-01-15/pair.json", '{"entry": []} {"entry": []}'),
        ("s3a://landing-zone/incoming/2026-01-15/quotes.json", "{'entry': []}"),
        ("s3a://landing-zone/incoming/2026-01-15/nothing.json", ""),
        ("s3a://landing-zone/incoming/2026-01-15/odd.json", '{"entry": 5}'),
    ]
    land = landing(spark, files)
    res = bundles.bundle_resources(land).collect()
    assert [(r.file_path.split("/")[-1], r.entry_index, r.resource_type, r.resource_id) for r in res] == [("good.json", 0, "Patient", "lighthouse-7")]
    bad = sorted(r.file_path.split("/")[-1] for r in bundles.unreadable_bundles(land).collect())
    assert bad == ["array.json", "closed.json", "listed.json", "more.json", "nothing.json", "pair.json", "quotes.json",
                   "sealed.json", "truncated.json"]


def test_each_row_keeps_its_own_file(spark):
    files = [("s3a://landing-zone/incoming/2026-01-15/a.json", bundle(PATIENT_1)),
             ("s3a://landing-zone/incoming/2026-01-16/a.json", bundle(PATIENT_1))]
    res = bundles.bundle_resources(landing(spark, files)).cache()
    res.count()
    rows = flatten.flatten_table(res, "patients").collect()
    assert sorted(r.file_source for r in rows) == sorted(f[0] for f in files)


def test_resource_routing(spark):
    res = _resources(spark, PATIENT_1, ORGANIZATION, ENCOUNTER, {"resourceType": "Claim", "id": "x"})
    got = {r.resource_type: (r.table_name, r.n_resources) for r in flatten.resource_routing(res).collect()}
    assert got == {"Patient": ("patients", 1), "Organization": (None, 1), "Encounter": ("encounters", 1), "Claim": (None, 1)}


def test_flatten_matches_stored_layout(spark, sf0001):
    from clinlake import jobs

    for table in ("patients", "encounters", "conditions", "observations", "procedures"):
        df = getattr(jobs, f"flatten_{table}")(spark, sf0001)
        stored = spark.read.parquet(f"{sf0001}/{table}.parquet")
        assert df.columns == stored.columns
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in stored.schema.fields]


def test_read_landing_files_from_a_folder(spark, tmp_path):
    day = tmp_path / "incoming" / "2026-01-15"
    day.mkdir(parents=True)
    (day / "a.json").write_text(bundle(PATIENT_1, ENCOUNTER), encoding="utf-8")
    (day / "b.json").write_text(bundle(CONDITION), encoding="utf-8")
    (day / "notes.txt").write_text("not a bundle", encoding="utf-8")
    land = bundles.read_landing_files(spark, str(tmp_path))
    rows = sorted(land.collect(), key=lambda r: r.file_path)
    assert [r.file_path.split("/")[-1] for r in rows] == ["a.json", "b.json"]
    assert {r.landing_date for r in rows} == {dt.date(2026, 1, 15)}
    res = bundles.bundle_resources(land)
    assert sorted(r.resource_type for r in res.collect()) == ["Condition", "Encounter", "Patient"]
