"""Each day of the rank history equals the ranking over what had landed by that day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.functions.files import file_batch
from repopulse.operators import marts, rank_history, scoring, staging
from repopulse.sources.tables import read_table
from tests.conftest import data_root

FIRST, LAST = dt.date(2026, 1, 1), dt.date(2026, 2, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_equal_the_ranking_over_landed_files(spark, folder):
    tables = [
        read_table(spark, f"{data_root()}/{folder}", name)
        for name in ("raw_repositories", "raw_commits", "raw_pull_requests")
    ]
    history = rank_history.rank_history(*tables, FIRST, LAST).collect()
    by_day = {}
    for row in history:
        by_day.setdefault(row.as_of_date, {})[row.repo_id] = row
    assert len(by_day) == 41 and sum(map(len, by_day.values())) == len(history)
    for day in (FIRST, dt.date(2026, 1, 20), LAST):
        batch = file_batch("source_file")
        repositories, commits, pulls = (t.where((batch == "history") | (batch <= day.isoformat())) for t in tables)
        latest = staging.latest_snapshots(repositories, first_by=("updated_at",))
        fact = marts.fact_repo_activity(staging.clean_commits(commits), staging.clean_pull_requests(pulls))
        metrics = scoring.repository_metrics(marts.dim_repository(staging.clean_repositories(latest, day)), fact, day)
        expected = {r.repo_id: (r.score_global, r.repo_rank) for r in scoring.score_repositories(metrics, None).collect()}
        assert {repo: (r.score_global, r.repo_rank) for repo, r in by_day[day].items()} == expected
    for row in history:
        before = by_day.get(row.as_of_date - dt.timedelta(days=1), {}).get(row.repo_id)
        assert row.previous_rank == (before.repo_rank if before else None)
