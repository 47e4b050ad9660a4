"""Silver cleaning: bronze rows to typed, defaulted silver rows.

Every function is a narrow transformation except ``latest_snapshots``,
which is one partially aggregated ``groupBy`` on the repository name.
Repeated landing rows stay repeated; nothing here deduplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import (
    cut,
    days_between,
    file_order,
    hour_boundaries,
    is_truthy_flag,
    weekday_sunday_zero,
)
from repopulse.schemas import BRONZE_TYPES

# Placeholder the silver layer writes for a missing commit author.  The
# extractors write a lower-case 'unknown', which is a different login.
MISSING_AUTHOR = "Unknown"
COMMIT_MESSAGE_LENGTH = 200


def clean_commits(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver commits: one row per bronze commit with a sha.

    ``author_login`` defaults to ``'Unknown'``; weekday (Sunday = 0) and hour
    come from ``author_date``; the message keeps its first 200 characters.
    ``keep`` names bronze columns carried through after the silver ones.
    """
    return raw.where(F.col("sha").isNotNull()).select(
        F.col("sha").alias("commit_sha"),
        F.col("repo_full_name").alias("repo_id"),
        F.coalesce(F.col("author_login"), F.lit(MISSING_AUTHOR)).alias("author_login"),
        F.col("author_date"),
        F.col("committer_date"),
        weekday_sunday_zero("author_date").alias("day_of_week"),
        F.hour("author_date").cast("long").alias("hour_of_day"),
        cut("message", COMMIT_MESSAGE_LENGTH).alias("message"),
        *keep,
    )


def pull_request_close_hours(created: Column, merged: Column, closed: Column) -> Column:
    """Hour boundaries from creation to merge, else to close, else NULL."""
    return (
        F.when(merged.isNotNull(), hour_boundaries(created, merged))
        .when(closed.isNotNull(), hour_boundaries(created, closed))
        .cast("long")
    )


def clean_pull_requests(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver pull requests: one row per bronze row with a number.

    ``pr_state`` comes from ``closed_at`` (the source state is ignored),
    ``is_merged`` from ``merged_at``, and hours to close run to the merge,
    else to the close.
    """
    created, merged, closed = F.col("created_at"), F.col("merged_at"), F.col("closed_at")
    return raw.where(F.col("pr_number").isNotNull()).select(
        F.col("pr_number").cast("int").alias("pr_number"),
        created,
        merged,
        closed,
        F.when(closed.isNotNull(), F.lit("closed")).otherwise(F.lit("open")).alias("pr_state"),
        merged.isNotNull().alias("is_merged"),
        F.col("draft").cast("boolean").alias("is_draft"),
        pull_request_close_hours(created, merged, closed).alias("time_to_close_hours"),
        F.col("user_login"),
        F.col("repo_full_name"),
        *keep,
    )


def clean_issues(raw: DataFrame, keep_repo: bool = False) -> DataFrame:
    """Silver issues: bronze issues with a number that are not pull requests.

    The issues listing also returns pull requests; a row is one when its
    free-text flag is a truthy spelling.  With ``keep_repo`` the repository
    column is kept first, so that ``(repo_full_name, issue_number)``
    identifies an issue; numbers are unique only within a repository.
    """
    kept = raw.where(F.col("issue_number").isNotNull() & ~is_truthy_flag("is_pull_request"))
    cols = [
        F.col("issue_number").cast("int").alias("issue_number"),
        F.col("title"),
        F.col("state"),
        F.col("created_at"),
        F.col("updated_at"),
        F.col("closed_at"),
    ]
    if keep_repo:
        cols = [F.col("repo_full_name")] + cols
    else:
        cols.append(F.lit(False).alias("is_pull_request"))
    cols.append(hour_boundaries("created_at", "closed_at").alias("time_to_close_hours"))
    return kept.select(*cols)


def latest_snapshots(raw: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
    """Each repository's row from the latest landing file that holds it.

    Files order history first, then by date (regular folder before
    ``incremental/``).  One partial + final aggregation on ``full_name``:
    ``max`` over a struct led by the file rank picks the latest file's row,
    deterministically among different rows of that file: by the columns of
    ``first_by``, then by all others.  Exact repeats collapse.  ``source_file``
    is dropped.
    """
    value_cols = [c for c in BRONZE_TYPES["raw_repositories"] if c != "full_name"]
    ranked = F.struct(
        file_order("source_file").alias("_rank"),
        *[F.col(c).alias(f"_by_{c}") for c in first_by],
        *[F.col(c) for c in value_cols],
    )
    latest = raw.groupBy("full_name").agg(F.max(ranked).alias("_latest"))
    return latest.select("full_name", *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def clean_repositories(latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Silver repositories from the latest snapshots, active ones only.

    ``archived = false`` is required, so a NULL flag drops the row too.
    Description and language get defaults; age is days to ``as_of``.
    """
    return latest.where(F.col("archived") == F.lit(False)).select(
        F.col("full_name").alias("repo_id"),
        F.col("created_at"),
        F.col("updated_at"),
        F.col("pushed_at"),
        F.col("stargazers_count").cast("int").alias("stargazers_count"),
        F.col("watchers_count").cast("int").alias("watchers_count"),
        F.col("open_issues_count").cast("int").alias("open_issues_count"),
        F.col("forks_count").cast("int").alias("forks_count"),
        F.col("size").cast("int").alias("size"),
        F.coalesce(F.col("description"), F.lit("No description")).alias("description"),
        F.coalesce(F.col("language"), F.lit("Unknown")).alias("language"),
        F.col("license_name"),
        F.col("default_branch"),
        F.col("has_wiki"),
        F.col("has_pages"),
        days_between(F.col("created_at"), F.lit(as_of)).alias("repo_age_days"),
        F.col("archived"),
    )
