"""Jobs over the odd data folder (NULLs, repeated rows, repeated keys)
still return what their expected-result SQL states."""

from __future__ import annotations

import os

import pytest

from repopulse.plans import expected_sql, expected_sql_names
from repopulse.plans.registry import JOBS
from tests.conftest import assert_same_rows, data_root, duckdb_rows, rows_of_spark

# File-by-file replays run dozens of jobs each; the main data folders cover them.
REPLAYS = {
    "load_bronze", "incremental_commits", "incremental_pull_requests", "merge_pull_requests_latest",
    "high_water_rejects", "fact_repo_activity_incremental",
}


@pytest.mark.parametrize("name", [n for n in expected_sql_names() if n not in REPLAYS])
def test_job_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    df = JOBS[name](spark, odd)
    cols, expected = duckdb_rows(expected_sql(name), odd)
    assert list(df.columns) == list(cols)
    assert_same_rows(rows_of_spark(df), expected)
