"""Warehouse model jobs over a data folder of landing tables.

Each job takes a Spark session and the folder holding the landing tables
and returns the DataFrame of one silver or gold model, built from every
landing row (bronze as a first load over all files would hold it).  The
reporting day is the last day of the daily extract window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import history, marts, scoring, staging
from repopulse.session import work_dir
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table

# Reporting day of the warehouse: the last day of the daily extract window.
AS_OF = dt.date(2026, 2, 10)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as table ``name`` and return what was stored."""
    return TableStore(spark, work_dir(spark, name)).replace(name, rows)


def compose_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_commits(_raw(spark, data_dir, "raw_commits"))


def compose_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_pull_requests(_raw(spark, data_dir, "raw_pull_requests"))


def compose_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_repo_activity(
        compose_commits(spark, data_dir), compose_pull_requests(spark, data_dir)
    )


def compose_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_contributor(
        compose_commits(spark, data_dir), compose_pull_requests(spark, data_dir)
    )


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "stg_commits", compose_commits(spark, data_dir))


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "stg_pull_requests", compose_pull_requests(spark, data_dir))


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_issues(_raw(spark, data_dir, "raw_issues"))


def stg_issues_with_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_issues(_raw(spark, data_dir, "raw_issues"), keep_repo=True)


def latest_repository_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.latest_snapshots(_raw(spark, data_dir, "raw_repositories"))


def stg_repositories(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staging.clean_repositories(latest_repository_snapshot(spark, data_dir), as_of)


def dim_repository(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _stored(spark, "dim_repository", marts.dim_repository(stg_repositories(spark, data_dir, as_of)))


def dim_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_contributor", compose_contributors(spark, data_dir))


def fact_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fact_repo_activity", compose_fact(spark, data_dir))


def repository_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    repositories = marts.dim_repository(stg_repositories(spark, data_dir, as_of))
    return scoring.repository_metrics(repositories, compose_fact(spark, data_dir), as_of)


def decile_ranks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scoring.decile_ranks(repository_metrics(spark, data_dir, as_of))


def weighted_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return scoring.weighted_scores(decile_ranks(spark, data_dir, as_of))


def scoring_repositories(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The flagship ranking: the ten best-scored active repositories."""
    best = scoring.score_repositories(repository_metrics(spark, data_dir, as_of), top_n=10)
    return _stored(spark, "scoring_repositories", best)


def scoring_repositories_all(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    return scoring.score_repositories(repository_metrics(spark, data_dir, as_of), top_n=None)


def scoring_higher_is_better(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    return scoring.score_repositories(
        repository_metrics(spark, data_dir, as_of), top_n=10, polarity="higher_is_better"
    )


def contributor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login and day: commits, pull requests opened, repositories touched."""
    return marts.contributor_daily_activity(
        compose_commits(spark, data_dir), compose_pull_requests(spark, data_dir)
    )


def repository_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and snapshot file: stars, forks, open issues and their changes."""
    return history.snapshot_trend(_raw(spark, data_dir, "raw_repositories"))
