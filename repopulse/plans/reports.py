"""Maintainers' reports over a data folder of landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import marts, reports, staging
from repopulse.operators.rank_history import rank_history
from repopulse.plans.models import AS_OF
from repopulse.session import work_dir
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table

FIRST_DAY = dt.date(2025, 10, 1)  # of the extracted history
FIRST_DAILY_DAY = dt.date(2026, 1, 1)
PROFILE_WEEKS = 20


def _pull_request_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests as first landed and as extracted again later."""
    return read_table(spark, data_dir, "raw_pull_requests").unionByName(
        read_table(spark, data_dir, "raw_pull_request_updates")
    )


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pull_request_lifecycle(_pull_request_landings(spark, data_dir))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    issues = read_table(spark, data_dir, "raw_issues")
    return reports.open_backlog_daily(issues, _pull_request_landings(spark, data_dir), FIRST_DAY, AS_OF)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contributor_retention(
        read_table(spark, data_dir, "raw_commits"), read_table(spark, data_dir, "raw_pull_requests")
    )


def repository_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repository_bus_factor(read_table(spark, data_dir, "raw_commits"))


def issue_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_label_report(read_table(spark, data_dir, "raw_issues"))


def _ranks(spark: SparkSession, data_dir: str, first: dt.date) -> DataFrame:
    tables = ("raw_repositories", "raw_commits", "raw_pull_requests")
    return rank_history(*[read_table(spark, data_dir, name) for name in tables], first, AS_OF)


def repository_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as it stood on each day of the daily extracts, written as a table."""
    store = TableStore(spark, work_dir(spark, "repository_rank_history"))
    return store.replace("repository_rank_history", _ranks(spark, data_dir, FIRST_DAILY_DAY))


def repository_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each repository's project page shows, written as one JSON document a line."""
    latest = staging.latest_snapshots(read_table(spark, data_dir, "raw_repositories"), first_by=("updated_at",))
    issues = read_table(spark, data_dir, "raw_issues")
    this_week = AS_OF - dt.timedelta(days=AS_OF.weekday())
    profiles = reports.repository_profiles(
        marts.dim_repository(staging.clean_repositories(latest, AS_OF)),
        _ranks(spark, data_dir, AS_OF),
        read_table(spark, data_dir, "raw_commits"),
        reports.open_backlog_daily(issues, _pull_request_landings(spark, data_dir), AS_OF, AS_OF),
        this_week - dt.timedelta(weeks=PROFILE_WEEKS - 1),
        this_week,
    )
    folder = f"{work_dir(spark, 'repository_profiles')}/profiles"
    profiles.write.json(folder)
    return spark.read.schema(profiles.schema).json(folder)
