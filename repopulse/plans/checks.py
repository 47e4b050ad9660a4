"""Data-quality jobs over a data folder, and the model build jobs.

The check jobs compose the warehouse lazily from the landing tables and
return one check's violations.  ``quality_report``, ``build_silver`` and
``build_gold`` build the warehouse into a fresh folder first, so each model
is computed once and every check reads stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import quality, staging
from repopulse.plans import models, warehouse
from repopulse.plans.models import AS_OF
from repopulse.session import work_dir
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table


def _bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in warehouse.BRONZE}


def _tables(spark: SparkSession, data_dir: str, scores: bool = False) -> dict[str, DataFrame]:
    return warehouse.warehouse_tables(spark, _bronze(spark, data_dir), AS_OF, scores)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _of(check_name: str):
    return [a for a in quality.ASSERTIONS if a.check_name == check_name]


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _union(
        [quality.check_unique(t[a.table_name], a.table_name, a.column_name) for a in _of("unique")]
    )


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    prs = staging.clean_pull_requests(read_table(spark, data_dir, "raw_pull_requests"))
    issues = staging.clean_issues(read_table(spark, data_dir, "raw_issues"), keep_repo=True)
    return quality.check_unique_composite(
        prs, "stg_pull_requests", "repo_full_name", "pr_number"
    ).unionByName(quality.check_unique_composite(issues, "stg_issues", "repo_full_name", "issue_number"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    by_table: dict[str, list[str]] = {}
    for a in _of("not_null"):
        by_table.setdefault(a.table_name, []).append(a.column_name)
    return _union([quality.check_not_null(t[name], name, cols) for name, cols in by_table.items()])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _union(
        [
            quality.check_accepted_values(t[a.table_name], a.table_name, a.column_name, a.values)
            for a in _of("accepted_values")
        ]
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _union(
        [
            quality.check_relationship(
                t[a.table_name], a.table_name, a.column_name, t[a.parent[0]], a.parent[1]
            )
            for a in _of("relationships")
        ]
    )


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_chronology(
        staging.clean_pull_requests(read_table(spark, data_dir, "raw_pull_requests"))
    )


def check_merge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_merge_rate(models.compose_fact(spark, data_dir))


def check_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ranking(_tables(spark, data_dir, scores=True)["scoring_repositories"])


def check_scoring_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, scores=True)
    return quality.check_scoring_completeness(t["dim_repository"], t["scoring_repositories"])


def _built_warehouse(spark: SparkSession, data_dir: str, job: str):
    store = TableStore(spark, work_dir(spark, job))
    bronze = _bronze(spark, data_dir)
    silver = warehouse.build_silver(store, bronze, AS_OF)
    gold = warehouse.build_gold(store, silver, AS_OF)
    return store, {**bronze, **silver, **gold}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run all 33 assertions and store the report."""
    store, tables = _built_warehouse(spark, data_dir, "quality_report")
    return warehouse.run_quality_report(store, tables)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "build_silver"))
    silver = warehouse.build_silver(store, _bronze(spark, data_dir), AS_OF)
    return warehouse.table_sizes(
        spark, silver, ("stg_repositories", "stg_commits", "stg_pull_requests", "stg_issues")
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tables = _built_warehouse(spark, data_dir, "build_gold")
    return warehouse.table_sizes(spark, tables, warehouse.GOLD_TABLES)
