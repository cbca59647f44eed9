"""Mondrian releases, what they keep of the dependence between attributes, and provenance."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from clinlake import jobs
from clinlake.operators import analytics, privacy
from test_privacy import _group_multisets, _records


def test_failing_buckets_are_withheld(spark):
    rows = [("few", "D1"), ("few", "D2"), ("few", "D3")] + [("same", "D1")] * 12 + [("null", None)] * 12 \
        + [("sound", f"D{i % 3}") for i in range(10)]
    records = spark.createDataFrame(rows, "bucket_id string, primary_diagnosis_code string")
    kept = privacy.withhold_failing(records, 10, 3).collect()
    assert Counter(r.bucket_id for r in kept) == {"sound": 10}
    assert privacy.withhold_failing(records.limit(0), 10, 3).count() == 0


def _information(joint):
    total = sum(joint.values())
    px, py = defaultdict(float), defaultdict(float)
    for (x, y), n in joint.items():
        px[x] += n / total
        py[y] += n / total
    return sum(n / total * math.log(n / total / px[x] / py[y]) for (x, y), n in joint.items())


def test_release_utility_brute_force(spark):
    records = privacy.bucket_fallback(_records(spark, 300), 3)
    groups = [("age_group", 0), ("gender", 0), ("primary_diagnosis_code", 1), ("medication_code", 2)]
    got = {(r.a, r.b): r for r in analytics.release_utility(records, groups).collect()}
    rows = records.collect()
    sizes = Counter(r.bucket_id for r in rows)
    assert len(got) == 6
    for (a, ga), (b, gb) in combinations(groups, 2):
        before = Counter((r[a], r[b]) for r in rows)
        after = Counter()
        for r in rows:  # every row's value of ``a`` meets every value of ``b`` in its bucket
            for s in rows:
                if r.bucket_id == s.bucket_id:
                    after[r[a], s[b]] += 1 / sizes[r.bucket_id]
        row = got[a, b]
        assert row.same_group == (ga == gb)
        assert abs(row.mi_before - _information(before)) < 1e-9
        assert abs(row.mi_after - _information(before if ga == gb else after)) < 1e-9
    empty = analytics.release_utility(records.limit(0), groups).collect()
    assert len(empty) == 6 and all(r.mi_before is None and r.mi_after is None for r in empty)


def test_mondrian_release_keeps_each_column_group(spark, sf001):
    records, groups = jobs._releasable(spark, sf001)
    released, inputs = jobs.mondrian_release(spark, sf001).collect(), records.collect()
    assert released and "patient_id" not in released[0]
    for group in {g for _, g in groups}:
        columns = [a for a, g in groups if g == group]
        assert _group_multisets(released, columns) == _group_multisets(inputs, columns)


def test_provenance_names_every_source(spark, sf001):
    rows = jobs.release_provenance(spark, sf001).collect()
    wh = jobs.warehouse(spark, sf001)
    current = {r.table_name: r.snapshot_id for r in wh.latest_snapshot().collect()}
    assert {r.table_name: r.snapshot_id for r in rows} == current
    patients = wh.current_rows("patients").filter("patient_id is not null")
    assert {r.released_rows for r in rows} == {patients.select("patient_id").distinct().count()}
    assert len({(r.release_id, r.output_sha256) for r in rows}) == 1 and len(rows[0].output_sha256) == 64
    assert rows[0].params == {"epsilon": "high=0.2,medium=0.3,low=0.5", "l": "3", "interval_width": "10",
                              "groups": "systolic_masked,condition_text|procedure_text"}
    versions = {r.table_name: r.schema_version for r in rows}
    assert versions["patients"].startswith("patient_id string, birth_date date")
