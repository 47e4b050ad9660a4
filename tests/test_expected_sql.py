"""Every job that ships expected-result SQL returns the rows its SQL states."""

from __future__ import annotations

import pytest

from repopulse.plans import expected_sql, expected_sql_names
from repopulse.plans.registry import JOBS
from tests.conftest import assert_same_rows, duckdb_rows, rows_of_spark


@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, sf_dir, name):
    job = JOBS[name]
    df = job(spark, sf_dir)
    cols, expected = duckdb_rows(expected_sql(name), sf_dir)
    assert list(df.columns) == list(cols)
    assert_same_rows(rows_of_spark(df), expected)
