"""The model build: silver and gold stages over bronze, and the test job.

``warehouse_tables`` composes every model lazily from the bronze tables.
``build_silver`` and ``build_gold`` publish them into a ``TableStore`` the
way the warehouse does (incremental silver tables and gold tables written,
the other silver models published as views), each stage reading the stored
output of the previous one so no model is computed twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import marts, quality, scoring, staging
from repopulse.sources.store import TableStore

BRONZE = ("raw_repositories", "raw_commits", "raw_pull_requests", "raw_issues")
SILVER_TABLES = ("stg_commits", "stg_pull_requests")
SILVER_VIEWS = ("stg_repositories", "stg_issues")
GOLD_DIMENSIONS = ("dim_repository", "dim_contributor", "dim_date", "fact_repo_activity")
GOLD_TABLES = GOLD_DIMENSIONS + ("scoring_repositories",)


def silver_models(bronze: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The four silver models from bronze."""
    return {
        "stg_repositories": staging.clean_repositories(
            staging.latest_snapshots(bronze["raw_repositories"]), as_of
        ),
        "stg_commits": staging.clean_commits(bronze["raw_commits"]),
        "stg_pull_requests": staging.clean_pull_requests(bronze["raw_pull_requests"]),
        "stg_issues": staging.clean_issues(bronze["raw_issues"]),
    }


def gold_dimensions(
    spark: SparkSession, silver: Mapping[str, DataFrame], as_of: dt.date
) -> dict[str, DataFrame]:
    """Dimensions and the daily fact from silver."""
    return {
        "dim_repository": marts.dim_repository(silver["stg_repositories"]),
        "dim_contributor": marts.dim_contributor(silver["stg_commits"], silver["stg_pull_requests"]),
        "dim_date": marts.dim_date(spark, as_of),
        "fact_repo_activity": marts.fact_repo_activity(
            silver["stg_commits"], silver["stg_pull_requests"]
        ),
    }


def score_table(gold: Mapping[str, DataFrame], as_of: dt.date, top_n: int | None = 10) -> DataFrame:
    metrics = scoring.repository_metrics(gold["dim_repository"], gold["fact_repo_activity"], as_of)
    return scoring.score_repositories(metrics, top_n=top_n)


def warehouse_tables(
    spark: SparkSession, bronze: Mapping[str, DataFrame], as_of: dt.date, scores: bool = False
) -> dict[str, DataFrame]:
    """Every bronze, silver and gold table, composed lazily.

    The score table is left out unless asked for: ranking runs at once.
    """
    tables = dict(bronze)
    tables.update(silver_models(bronze, as_of))
    tables.update(gold_dimensions(spark, tables, as_of))
    if scores:
        tables["scoring_repositories"] = score_table(tables, as_of)
    return tables


def build_silver(
    store: TableStore, bronze: Mapping[str, DataFrame], as_of: dt.date
) -> dict[str, DataFrame]:
    """Publish silver: commit and pull-request tables written, the
    repository and issue models as views.  Returns the published tables."""
    models = silver_models(bronze, as_of)
    published: dict[str, DataFrame] = {}
    for name in SILVER_TABLES:
        published[name] = store.replace(name, models[name])
    for name in SILVER_VIEWS:
        models[name].createOrReplaceTempView(name)
        published[name] = store.spark.table(name)
    return published


def build_gold(
    store: TableStore, silver: Mapping[str, DataFrame], as_of: dt.date
) -> dict[str, DataFrame]:
    """Rebuild the dimensions and the fact, then the scores from the stored
    fact and dimension."""
    gold = {
        name: store.replace(name, df)
        for name, df in gold_dimensions(store.spark, silver, as_of).items()
    }
    gold["scoring_repositories"] = store.replace("scoring_repositories", score_table(gold, as_of))
    return gold


def table_sizes(spark: SparkSession, tables: Mapping[str, DataFrame], names) -> DataFrame:
    """Report of (table_name, row_count); each count is its own Spark job."""
    rows = [(name, tables[name].count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_quality_report(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the 33 assertions over the built tables and store the report."""
    return store.replace("quality_report", quality.quality_report(tables))
