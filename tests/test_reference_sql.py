"""Warehouse, cohort and quality queries against their reference SQL run by DuckDB."""

import os

import pytest

from clinlake import jobs, reference_sql
from clinlake.operators import cohorts, flatten, quality
from clinlake.plans import catalog
from clinlake.sources.warehouse import current_rows_sql
from clinlake.spec import PATIENTS, Check
from clinlake.testing import diff_summary, duckdb_rows, normalize_rows

CASES = {
    "condition_search": (jobs.condition_search, lambda: cohorts.condition_search_sql(current_rows_sql("conditions"))),
    "condition_cohort": (jobs.condition_cohort,
                         lambda: cohorts.condition_cohort_sql(current_rows_sql("conditions"), current_rows_sql("patients"))),
    "table_counts": (jobs.table_counts, lambda: catalog.table_counts_sql(current_rows_sql)),
    "expect_not_null": (jobs.expect_not_null, lambda: quality.expectation_sql("observations", Check("not_null", "patient_id"))),
    "expect_in_set": (jobs.expect_in_set, lambda: quality.expectation_sql("patients", PATIENTS.suite[2])),
    "expect_length": (jobs.expect_length, lambda: quality.expectation_sql("patients", PATIENTS.suite[3])),
    "validate_suite": (jobs.validate_suite, quality.validate_suite_sql),
    "validation_report": (jobs.validation_report, lambda: quality.validation_report_sql(current_rows_sql)),
    "resource_routing": (jobs.resource_routing, lambda: flatten.RESOURCE_ROUTING_SQL),
    "unreadable_bundles": (jobs.unreadable_bundles, lambda: flatten.UNREADABLE_BUNDLES_SQL),
}
CASES.update({f"flatten_{t}": (getattr(jobs, f"flatten_{t}"), lambda t=t: flatten.FLATTEN_SQL[t]) for t in flatten.FLATTEN_SQL})
CASES.update({name: (getattr(jobs, name), lambda name=name: reference_sql.BY_QUERY[name]) for name in reference_sql.BY_QUERY})


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables not available")
    run, sql = CASES[name]
    got = normalize_rows(run(spark, data_dir).collect())
    exp = normalize_rows(duckdb_rows(data_dir, sql()))
    assert got == exp, diff_summary(exp, got)


def test_bundle_resources_keep_each_resource_as_written(spark, data_root):
    import json

    sf = os.path.join(data_root, "sf0.01")
    sql = ("WITH " + flatten.RESOURCES_CTE.strip() +
           " SELECT file_path, entry_index, json_extract_string(res, '$.resourceType'), "
           "json_extract_string(res, '$.id'), CAST(res AS VARCHAR) FROM resources")
    expected = {(r[0], r[1]): (r[2], r[3], json.loads(r[4]) if r[4] is not None else None) for r in duckdb_rows(sf, sql)}
    got = {(r.file_path, r.entry_index): (r.resource_type, r.resource_id,
                                          json.loads(r.resource_json) if r.resource_json is not None else None)
           for r in jobs.bundle_resources(spark, sf).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)
