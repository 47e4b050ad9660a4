"""Data-quality checks.  Each returns the violating rows; empty passes.

Checks are aggregations over the built tables; none collects rows to the
driver.  The 33 declared assertions of the warehouse are listed in
``ASSERTIONS`` and run together by ``quality_report``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table_name", "column_name", "value", "n")


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("n").cast("long"),
        )
    )


def check_unique_composite(
    df: DataFrame, table: str, repo_col: str, number_col: str
) -> DataFrame:
    """Per-repository keys occurring more than once; keys with a NULL part skip."""
    return (
        df.where(F.col(repo_col).isNotNull() & F.col(number_col).isNotNull())
        .groupBy(repo_col, number_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.col(repo_col).alias("repo_full_name"),
            F.col(number_col).cast("long").alias("number"),
            F.col("n").cast("long"),
        )
    )


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL counts of ``columns`` in one pass: one row per column."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("failures"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.failures"
    )


def check_accepted_values(
    df: DataFrame, table: str, column: str, values: Sequence[object]
) -> DataFrame:
    """Values outside ``values`` with their counts; NULL passes."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("n").cast("long"),
        )
    )


def check_relationship(
    child: DataFrame, table: str, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Non-NULL child values with no parent row, with child row counts.

    The child is pre-aggregated per value before the anti join, so the join
    sees one row per distinct value.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return per_value.join(parents, column, "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("n").cast("long"),
    )


def check_chronology(stg_prs: DataFrame) -> DataFrame:
    """Pull requests closed or merged before they were created."""
    created = F.col("created_at")
    bad = F.coalesce(F.col("closed_at") < created, F.lit(False)) | F.coalesce(
        F.col("merged_at") < created, F.lit(False)
    )
    return stg_prs.where(bad).select(
        F.col("repo_full_name").alias("repo_id"),
        "pr_number",
        "created_at",
        "closed_at",
        "merged_at",
    )


def check_merge_rate(fact: DataFrame) -> DataFrame:
    """Repositories with more merged than opened pull requests in the fact."""
    return (
        fact.groupBy("repo_id")
        .agg(
            F.sum("prs_opened").cast("long").alias("total_prs"),
            F.sum("prs_merged").cast("long").alias("merged_prs"),
        )
        .where(F.col("merged_prs") > F.col("total_prs"))
    )


def check_ranking(scores: DataFrame) -> DataFrame:
    """Rank-one rows scoring below the table's best score."""
    best = scores.select(F.max("score_global")).scalar()
    return scores.where((F.col("repo_rank") == 1) & (F.col("score_global") < best)).select(
        "repo_id", "score_global", "repo_rank"
    )


def check_scoring_completeness(dim_repo: DataFrame, scores: DataFrame) -> DataFrame:
    """Repositories of the dimension without a score row."""
    return dim_repo.select("repo_id").join(scores.select("repo_id"), "repo_id", "left_anti")


@dataclass(frozen=True)
class Assertion:
    check_name: str
    table_name: str
    column_name: str | None
    values: tuple = ()
    parent: tuple[str, str] | None = None


# The warehouse's declared assertions, in declaration order.
ASSERTIONS: tuple[Assertion, ...] = (
    Assertion("unique", "raw_repositories", "full_name"),
    Assertion("not_null", "raw_repositories", "full_name"),
    Assertion("not_null", "raw_commits", "sha"),
    Assertion("not_null", "raw_pull_requests", "pr_number"),
    Assertion("not_null", "raw_issues", "issue_number"),
    Assertion("unique", "stg_repositories", "repo_id"),
    Assertion("not_null", "stg_repositories", "repo_id"),
    Assertion("unique", "stg_commits", "commit_sha"),
    Assertion("not_null", "stg_commits", "commit_sha"),
    Assertion("accepted_values", "stg_commits", "day_of_week", (0, 1, 2, 3, 4, 5, 6)),
    Assertion("unique", "stg_pull_requests", "pr_number"),
    Assertion("not_null", "stg_pull_requests", "pr_number"),
    Assertion("accepted_values", "stg_pull_requests", "pr_state", ("open", "closed")),
    Assertion("unique", "stg_issues", "issue_number"),
    Assertion("not_null", "stg_issues", "issue_number"),
    Assertion("unique", "dim_repository", "repo_id"),
    Assertion("not_null", "dim_repository", "repo_id"),
    Assertion("unique", "dim_date", "date_id"),
    Assertion("not_null", "dim_date", "date_id"),
    Assertion("accepted_values", "dim_date", "day_of_week", (0, 1, 2, 3, 4, 5, 6)),
    Assertion("accepted_values", "dim_date", "quarter", (1, 2, 3, 4)),
    Assertion("accepted_values", "dim_date", "is_weekend", (True, False)),
    Assertion("unique", "dim_contributor", "contributor_id"),
    Assertion("not_null", "dim_contributor", "contributor_id"),
    Assertion("not_null", "dim_contributor", "login"),
    Assertion("not_null", "fact_repo_activity", "repo_id"),
    Assertion("relationships", "fact_repo_activity", "repo_id", parent=("dim_repository", "repo_id")),
    Assertion("not_null", "fact_repo_activity", "date_id"),
    Assertion("relationships", "fact_repo_activity", "date_id", parent=("dim_date", "date_id")),
    Assertion("chronology", "stg_pull_requests", None),
    Assertion("merge_rate", "fact_repo_activity", None),
    Assertion("ranking", "scoring_repositories", None),
    Assertion("scoring_completeness", "dim_repository", None),
)


COLUMN_CHECKS = ("unique", "not_null", "accepted_values")


def _column_failures(assertions: Sequence[Assertion], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of all checks on single columns, from one scan of each table.

    The checked columns are stacked as (table, column, value) and counted by value.  Where
    only NULLs matter, all other values count as one, so they don't reach the shuffle.
    """
    checks: dict[str, dict[str, dict[str, Assertion]]] = {}
    for a in assertions:
        checks.setdefault(a.table_name, {}).setdefault(a.column_name, {})[a.check_name] = a
    stacked = []
    for table, columns in checks.items():
        values = []
        for column, wanted in columns.items():
            value = F.col(column).cast("string")
            if wanted.keys() == {"not_null"}:
                value = F.when(F.col(column).isNotNull(), "")
            accepted = F.lit(True)
            if "accepted_values" in wanted:
                accepted = F.col(column).isin(*wanted["accepted_values"].values)
            values.append(F.struct(F.lit(column).alias("column_name"), value.alias("value"), accepted.alias("accepted")))
        stacked.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*values))))
    key = ["table_name", "column_name"]
    present = F.col("value").isNotNull()
    failures = {
        "unique": F.count_if(present & (F.col("n") > 1)),
        "not_null": F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)),
        "accepted_values": F.count_if(present & ~F.col("accepted")),
    }
    counted = (
        reduce(DataFrame.unionByName, stacked)
        .groupBy(*key, "value", "accepted").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(*[count.alias(name) for name, count in failures.items()])
    )
    # Every assertion has a row, also over an empty table.
    declared = tables[assertions[0].table_name].sparkSession.createDataFrame(
        [(a.check_name, a.table_name, a.column_name) for a in assertions],
        "check_name string, table_name string, column_name string",
    )
    found = F.coalesce(*[F.when(F.col("check_name") == name, F.col(name)) for name in failures], F.lit(0))
    return declared.join(counted, key, "left").select("check_name", *key, found.alias("failures"))


def _assertion_rows(a: Assertion, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of one assertion, as a DataFrame whose row count is failures."""
    df = tables[a.table_name]
    if a.check_name == "relationships":
        parent_table, field = a.parent
        return df.where(F.col(a.column_name).isNotNull()).join(
            tables[parent_table].select(F.col(field).alias(a.column_name)),
            a.column_name,
            "left_anti",
        )
    if a.check_name == "chronology":
        return check_chronology(df)
    if a.check_name == "merge_rate":
        return check_merge_rate(df)
    if a.check_name == "ranking":
        return check_ranking(df)
    if a.check_name == "scoring_completeness":
        return check_scoring_completeness(df, tables["scoring_repositories"])
    raise ValueError(f"unknown check {a.check_name!r}")


def quality_report(
    tables: Mapping[str, DataFrame], assertions: Sequence[Assertion] = ASSERTIONS
) -> DataFrame:
    """One row per assertion: check, table, column, failures and passed.

    Every assertion runs, whatever the others find: a failing check never stops the rest.
    """
    on_columns = [a for a in assertions if a.check_name in COLUMN_CHECKS]
    parts = [_column_failures(on_columns, tables)] if on_columns else []
    for a in assertions:
        if a.check_name not in COLUMN_CHECKS:
            parts.append(
                _assertion_rows(a, tables).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(a.check_name).alias("check_name"),
                    F.lit(a.table_name).alias("table_name"),
                    F.lit(a.column_name).cast("string").alias("column_name"),
                    "failures",
                )
            )
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)
