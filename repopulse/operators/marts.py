"""Gold marts: repository, contributor and calendar dimensions and the daily
activity fact.

Aggregations are plain ``groupBy`` + ``agg`` so Spark runs them as partial
(map-side) plus final hash aggregation; a hot repository or login is
combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions import date_key, weekday_sunday_zero
from repopulse.operators.loading import likely_matches

EXCLUDED_LOGINS = ("Unknown",)


def dim_repository(stg_repos: DataFrame) -> DataFrame:
    """Repository dimension: owner and name split out of ``owner/name``."""
    return stg_repos.select(
        F.col("repo_id"),
        F.split_part(F.col("repo_id"), F.lit("/"), F.lit(2)).alias("repo_name"),
        F.split_part(F.col("repo_id"), F.lit("/"), F.lit(1)).alias("owner_login"),
        F.col("description"),
        F.col("language"),
        F.col("license_name"),
        F.col("stargazers_count").cast("int").alias("stars_count"),
        F.col("forks_count").cast("int").alias("forks_count"),
        F.col("watchers_count").cast("int").alias("watchers_count"),
        F.col("created_at"),
        F.col("repo_age_days"),
        F.col("default_branch"),
        F.col("has_wiki"),
        F.col("has_pages"),
    )


def dim_contributor(
    stg_commits: DataFrame,
    stg_prs: DataFrame,
    exclude_logins: Sequence[str] = EXCLUDED_LOGINS,
) -> DataFrame:
    """Contributor dimension from commit and pull-request authorship.

    Commits give (author, repository, author date), pull requests (user,
    repository, creation time).  Logins in ``exclude_logins`` (exact,
    case-sensitive) are dropped; other placeholders stay.  Per login: first
    activity, distinct repositories and activity count, repeats counted.
    The distinct count is planned as a two-level aggregate on
    (login, repository) then login, so a hot login is pre-combined.
    """
    commits = stg_commits.select(
        F.col("author_login").alias("login"),
        F.col("repo_id").alias("repo"),
        F.col("author_date").alias("at"),
    )
    prs = stg_prs.select(
        F.col("user_login").alias("login"),
        F.col("repo_full_name").alias("repo"),
        F.col("created_at").alias("at"),
    )
    stacked = commits.unionByName(prs).where(
        F.col("login").isNotNull() & ~F.col("login").isin(*exclude_logins)
    )
    return stacked.groupBy("login").agg(
        F.min("at").alias("first_contribution_at"),
        F.countDistinct("repo").alias("repos_contributed_to"),
        F.count(F.lit(1)).alias("total_activities"),
    ).select(
        F.col("login").alias("contributor_id"),
        F.col("login"),
        "first_contribution_at",
        "repos_contributed_to",
        "total_activities",
    )


def dim_date(spark: SparkSession, as_of: dt.date, years: int = 5) -> DataFrame:
    """Calendar: one row per day from ``years`` before ``as_of`` to ``as_of``.

    Weekday counts Sunday as 0, weeks are ISO weeks, names are full English
    names.  The series is generated by one ``sequence`` and exploded, so the
    rows come from a single generator row (a bounded calendar, not data).
    """
    start = F.add_months(F.lit(as_of), -12 * years)
    days = spark.range(1).select(
        F.explode(F.sequence(start, F.lit(as_of), F.expr("interval 1 day"))).alias("full_date")
    )
    dow = weekday_sunday_zero("full_date")
    return days.select(
        date_key("full_date").alias("date_id"),
        F.col("full_date"),
        F.year("full_date").cast("long").alias("year"),
        F.month("full_date").cast("long").alias("month"),
        F.weekofyear("full_date").cast("long").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.quarter("full_date").cast("long").alias("quarter"),
    )


def fact_repo_activity(stg_commits: DataFrame, stg_prs: DataFrame) -> DataFrame:
    """Daily activity per repository: commits, distinct authors, pull
    requests opened and merged (on their creation day) and mean close hours.

    Commit and pull-request rows are stacked into one narrow stream and
    aggregated once on (repository, day), so both sides share one shuffle.
    A NULL day forms its own key whose counts are 0 and mean NULL: undated
    activity is kept visible but never counted.
    """
    days = _activity(stg_commits, stg_prs).groupBy("repo_id", "activity_date").agg(
        F.count_if(F.col("is_commit")).alias("commits_count"),
        F.countDistinct("committer").alias("unique_committers"),
        F.count_if(~F.col("is_commit")).alias("prs_opened"),
        F.count_if(F.col("is_merged")).alias("prs_merged"),
        F.avg("close_hours").alias("avg_pr_close_hours"),
    )
    return _fact_columns(days)


def fact_after_each_step(stg_commits: DataFrame, stg_prs: DataFrame, step: str) -> DataFrame:
    """The rows of ``fact_repo_activity`` that each step changes, as they are after it.

    Both tables have the number of the step that brought a row in the column ``step``; it is
    negative for rows from before.  A day's fact is a running sum over its steps.
    """
    day = ("repo_id", "activity_date")
    rows = _activity(stg_commits, stg_prs, step)
    by_committer = likely_matches(rows, rows.where(F.col(step) >= 0), day).groupBy(*day, step, "committer").agg(
        F.count_if("is_commit").alias("commits"), F.count_if(~F.col("is_commit")).alias("opened"),
        F.count_if("is_merged").alias("merged"), F.sum("close_hours").alias("hours"), F.count("close_hours").alias("closed"),
    )
    first = F.min(step).over(Window.partitionBy(*day, "committer"))
    by_step = by_committer.withColumn("is_new", F.col("committer").isNotNull() & (F.col(step) == first)).groupBy(*day, step).agg(
        F.count_if("is_new").alias("committers"), *[F.sum(c).alias(c) for c in ("commits", "opened", "merged", "hours", "closed")]
    )
    so_far = Window.partitionBy(*day).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda column: F.sum(column).over(so_far)
    days = by_step.select(
        *day, step, total("commits").alias("commits_count"), total("committers").alias("unique_committers"),
        total("opened").alias("prs_opened"), total("merged").alias("prs_merged"),
        F.try_divide(total("hours"), total("closed")).alias("avg_pr_close_hours"),
    )
    return _fact_columns(days.where(F.col(step) >= 0), step)


def _activity(stg_commits: DataFrame, stg_prs: DataFrame, *keep: str) -> DataFrame:
    """Commits and pull requests as one narrow stream of rows."""
    commits = stg_commits.select(
        F.col("repo_id"),
        F.to_date("author_date").alias("activity_date"),
        F.col("author_login").alias("committer"),
        F.lit(True).alias("is_commit"),
        F.lit(None).cast("boolean").alias("is_merged"),
        F.lit(None).cast("long").alias("close_hours"),
        *keep,
    )
    prs = stg_prs.select(
        F.col("repo_full_name").alias("repo_id"),
        F.to_date("created_at").alias("activity_date"),
        F.lit(None).cast("string").alias("committer"),
        F.lit(False).alias("is_commit"),
        F.col("is_merged"),
        F.col("time_to_close_hours").alias("close_hours"),
        *keep,
    )
    return commits.unionByName(prs)


def _fact_columns(days: DataFrame, *keep: str) -> DataFrame:
    dated = F.col("activity_date").isNotNull()
    return days.select(
        "repo_id",
        "activity_date",
        date_key("activity_date").alias("date_id"),
        *[
            F.when(dated, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
            for c in ("commits_count", "unique_committers", "prs_opened", "prs_merged")
        ],
        F.when(dated, F.col("avg_pr_close_hours")).cast("double").alias("avg_pr_close_hours"),
        *keep,
    )


def contributor_daily_activity(
    stg_commits: DataFrame,
    stg_prs: DataFrame,
    exclude_logins: Sequence[str] = EXCLUDED_LOGINS,
) -> DataFrame:
    """Per login and day: commits authored, pull requests opened and the
    distinct repositories touched that day.

    The same authorship as the contributor dimension (``exclude_logins``
    dropped, other placeholders kept), stacked and aggregated once on
    (login, day); rows without a time are left out, since they have no day.
    """
    commits = stg_commits.select(
        F.col("author_login").alias("login"),
        F.to_date("author_date").alias("activity_date"),
        F.col("repo_id").alias("repo"),
        F.lit(True).alias("is_commit"),
    )
    prs = stg_prs.select(
        F.col("user_login").alias("login"),
        F.to_date("created_at").alias("activity_date"),
        F.col("repo_full_name").alias("repo"),
        F.lit(False).alias("is_commit"),
    )
    stacked = commits.unionByName(prs).where(
        F.col("login").isNotNull()
        & ~F.col("login").isin(*exclude_logins)
        & F.col("activity_date").isNotNull()
    )
    return stacked.groupBy("login", "activity_date").agg(
        F.count_if("is_commit").cast("long").alias("commits"),
        F.count_if(~F.col("is_commit")).cast("long").alias("prs_opened"),
        F.countDistinct("repo").cast("long").alias("repositories"),
    )
