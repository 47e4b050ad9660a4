"""The repository ranking as it stood on each day, from what had landed by then.

All days are ranked together.  Rows are first summed up by the day they landed, so each
repository's snapshot and each day of its activity become a few values, valid from one
landing to the next; only these are laid out by reporting day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import file_order
from repopulse.functions.files import HISTORY_BATCH, file_batch
from repopulse.operators import scoring
from repopulse.operators.staging import MISSING_AUTHOR, pull_request_close_hours
from repopulse.schemas import BRONZE_TYPES

DAY = "as_of_date"


def rank_history(
    repositories: DataFrame, commits: DataFrame, pull_requests: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Score, rank and the previous day's rank of every active repository, per day from ``first`` to ``last``.

    A day's ranking uses the history files and those dated up to that day.  A repository
    that a day's file leaves out keeps its latest snapshot.
    """
    metrics = scoring.repository_metrics(
        _snapshots_by_day(repositories, first, last),
        _activity_by_day(commits, pull_requests, first, last),
        F.col(DAY),
        groups=[DAY],
    )
    ranks = scoring.decile_ranks(metrics, groups=[DAY])
    ranked = scoring.rank_scores(scoring.weighted_scores(ranks, with_points=True, groups=[DAY]), [DAY])
    by_day = Window.partitionBy("repo_id").orderBy(DAY)
    day_before = F.lag(DAY).over(by_day) == F.date_sub(DAY, 1)
    return ranked.select(
        DAY, "repo_id", "score_global", "repo_rank", F.when(day_before, F.lag("repo_rank").over(by_day)).alias("previous_rank")
    )


def _landed_on(first: dt.date) -> Column:
    """The first reporting day that sees a row; NULL if its file has no date."""
    batch = file_batch("source_file")
    day = F.try_to_date(batch, "yyyy-MM-dd")
    return F.when((batch == HISTORY_BATCH) | (day < first), F.lit(first)).otherwise(day)


def _each_day(since: str, until: Column, last: dt.date) -> Column:
    """The days from ``since`` to the day before ``until``, or to ``last`` if nothing follows."""
    end = F.coalesce(F.date_sub(until, 1), F.lit(last))
    return F.explode(F.when(F.col(since) <= end, F.sequence(since, end))).alias(DAY)


def _snapshots_by_day(repositories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active repositories with the counters of their latest snapshot, per day."""
    columns = [c for c in BRONZE_TYPES["raw_repositories"] if c != "full_name"]
    newest = F.max(F.struct(F.col("updated_at").alias("newest"), *columns)).alias("row")
    in_file_order = Window.partitionBy("full_name").orderBy("rank", "source_file")
    return (
        repositories.withColumn("landed", _landed_on(first)).where(F.col("landed") <= last)
        .groupBy("full_name", "source_file", "landed").agg(newest)
        .select("full_name", "source_file", "landed", file_order("source_file").alias("rank"), "row.*")
        .withColumn("next", F.lead("landed").over(in_file_order))
        .where("archived = false")
        .select(
            F.col("full_name").alias("repo_id"), F.col("stargazers_count").alias("stars_count"), "forks_count",
            "watchers_count", _each_day("landed", F.col("next"), last),
        )
    )


def _activity_by_day(commits: DataFrame, pull_requests: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The daily activity fact as each reporting day saw it."""
    activity = ["repo_id", "activity_date"]
    committer = Window.partitionBy(*activity, "committer")
    by_committer = (
        commits.where("sha IS NOT NULL")
        .select(
            F.col("repo_full_name").alias("repo_id"), F.to_date("author_date").alias("activity_date"),
            F.coalesce("author_login", F.lit(MISSING_AUTHOR)).alias("committer"), _landed_on(first).alias("landed"),
        )
        .where(F.col("activity_date").isNotNull() & (F.col("landed") <= last))
        .groupBy(*activity, "committer", "landed").agg(F.count("*").alias("commits_count"))
        .withColumn("unique_committers", (F.col("landed") == F.min("landed").over(committer)).cast("long"))
    )
    hours = pull_request_close_hours(F.col("created_at"), F.col("merged_at"), F.col("closed_at"))
    pulls = pull_requests.where("pr_number IS NOT NULL").select(
        F.col("repo_full_name").alias("repo_id"), F.to_date("created_at").alias("activity_date"),
        _landed_on(first).alias("landed"), F.lit(1).alias("prs_opened"),
        F.col("merged_at").isNotNull().cast("int").alias("prs_merged"),
        hours.alias("hours"), hours.isNotNull().cast("int").alias("closed"),
    ).where(F.col("activity_date").isNotNull() & (F.col("landed") <= last))
    sums = ["commits_count", "unique_committers", "prs_opened", "prs_merged", "hours", "closed"]
    so_far = Window.partitionBy(*activity).orderBy("landed")  # one row per landing day
    return (
        by_committer.drop("committer").unionByName(pulls, allowMissingColumns=True)
        .groupBy(*activity, "landed").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
        .select(*activity, "landed", F.lead("landed").over(so_far).alias("next"), *[F.sum(c).over(so_far).alias(c) for c in sums])
        .select(
            *activity, *sums[:4], F.try_divide("hours", "closed").alias("avg_pr_close_hours"),
            _each_day("landed", F.col("next"), last),
        )
    )
