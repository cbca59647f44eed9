"""Patient profiles against their reference SQL."""

import pytest

from clinlake import jobs
from clinlake.operators import profiles
from clinlake.sources.warehouse import current_rows_sql
from clinlake.testing import diff_summary, duckdb_rows, normalize_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, table", [
    (jobs.encounter_summary, profiles.encounter_summary_sql, "encounters"),
    (jobs.observation_latest, profiles.observation_latest_sql, "observations"),
])
def test_profiles_match_sql(spark, data_root, folder, job, sql, table):
    path = f"{data_root}/{folder}"
    expected = normalize_rows(duckdb_rows(path, sql(current_rows_sql(table))))
    actual = normalize_rows(job(spark, path).collect())
    assert expected == actual, diff_summary(expected, actual)
