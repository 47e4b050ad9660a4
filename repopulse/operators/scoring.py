"""Repository ranking: metrics, ten-bucket ranks, weighted scores and rank.

The ranking has seven independent ten-bucket splits (``ntile(10)``) over
the whole repository table, four component scores and a weighted total.

Scale notes:

- Metrics fold the trailing-window sums and the all-time sums into one
  aggregate over the fact, so the fact is scanned once.
- Ten-bucket splits need each row's exact position in a total order.  The
  seven orderings are stacked into one long table, range-partitioned and
  sorted once, positions come from per-partition counts, and the buckets are
  pivoted back with one aggregation, so no task sees all repositories.
- The weighted total is an integer number of points with a small range, so
  the rank comes from counts per distinct point value (a table of at most a
  few hundred rows) instead of another unpartitioned window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root

RECENT_DAYS = 30
BUCKETS = 10
# Digits kept of averages that rank repositories: sums of doubles depend on the
# order of their parts in the last digits, and equal repositories must stay equal.
AVERAGE_DIGITS = 9


@dataclass(frozen=True)
class Ordering:
    """One ten-bucket ranking: metric column, direction and NULL placement."""

    column: str
    descending: bool
    nulls_last: bool


# The published ranking: every metric descending, so the largest value gets
# bucket 1 and, since higher buckets score more, low values score high.
# Only the close time points the intended way; NULLs sort last there.
DESCENDING_ORDERINGS: Mapping[str, Ordering] = {
    "rank_stars": Ordering("stargazers_count", True, True),
    "rank_forks": Ordering("forks_count", True, True),
    "rank_watchers": Ordering("watchers_count", True, True),
    "rank_commits": Ordering("recent_commits", True, True),
    "rank_contributors": Ordering("recent_contributors", True, True),
    "rank_pr_speed": Ordering("avg_pr_close_hours", True, True),
    "rank_pr_ratio": Ordering("pr_merge_ratio", True, True),
}

# Corrected polarity: larger stars, activity and merge ratio get higher
# buckets; slow close times, and no recent close at all, get low buckets.
HIGHER_IS_BETTER_ORDERINGS: Mapping[str, Ordering] = {
    "rank_stars": Ordering("stargazers_count", False, True),
    "rank_forks": Ordering("forks_count", False, True),
    "rank_watchers": Ordering("watchers_count", False, True),
    "rank_commits": Ordering("recent_commits", False, True),
    "rank_contributors": Ordering("recent_contributors", False, True),
    "rank_pr_speed": Ordering("avg_pr_close_hours", True, False),
    "rank_pr_ratio": Ordering("pr_merge_ratio", False, True),
}

POLARITIES = {"descending": DESCENDING_ORDERINGS, "higher_is_better": HIGHER_IS_BETTER_ORDERINGS}
RANK_COLUMNS = tuple(DESCENDING_ORDERINGS)


def repository_metrics(
    dim_repo: DataFrame,
    fact: DataFrame,
    as_of: dt.date | Column,
    window_days: int = RECENT_DAYS,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Per-repository inputs of the ranking.

    Recent means ``activity_date >= as_of - window_days`` with no upper
    bound.  Recent contributors sum daily distinct authors (author-days);
    the recent close time averages the daily averages.  The merge ratio is
    0.0 without pull requests.  Fact rows of repositories outside the
    dimension are ignored.  ``groups`` names columns of both tables, such as
    a reporting day, that keep separate rankings apart.
    """
    recent = F.col("activity_date") >= F.date_sub(F.lit(as_of), window_days)
    per_repo = fact.groupBy(*groups, "repo_id").agg(
        F.sum(F.when(recent, F.col("commits_count"))).alias("recent_commits"),
        F.sum(F.when(recent, F.col("prs_merged"))).alias("recent_merged_prs"),
        F.sum(F.when(recent, F.col("unique_committers"))).alias("recent_contributors"),
        F.avg(F.when(recent, F.col("avg_pr_close_hours"))).alias("avg_pr_close_hours"),
        F.sum("prs_opened").alias("total_prs"),
        F.sum("prs_merged").alias("merged_prs"),
    )
    joined = dim_repo.select(
        *groups,
        "repo_id",
        F.col("stars_count").alias("stargazers_count"),
        "forks_count",
        "watchers_count",
    ).join(per_repo, [*groups, "repo_id"], "left")
    total = F.coalesce(F.col("total_prs"), F.lit(0)).cast("long")
    merged = F.coalesce(F.col("merged_prs"), F.lit(0)).cast("long")
    return joined.select(
        *groups,
        "repo_id",
        F.col("stargazers_count").cast("int").alias("stargazers_count"),
        F.col("forks_count").cast("int").alias("forks_count"),
        F.col("watchers_count").cast("int").alias("watchers_count"),
        F.coalesce(F.col("recent_commits"), F.lit(0)).cast("long").alias("recent_commits"),
        F.coalesce(F.col("recent_merged_prs"), F.lit(0)).cast("long").alias("recent_merged_prs"),
        F.coalesce(F.col("recent_contributors"), F.lit(0)).cast("long").alias("recent_contributors"),
        F.col("avg_pr_close_hours").cast("double").alias("avg_pr_close_hours"),
        total.alias("total_prs"),
        merged.alias("merged_prs"),
        F.when(total > 0, merged.cast("double") / total.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("pr_merge_ratio"),
    )


def bucket_of(position: Column, n: Column, buckets: int = BUCKETS) -> Column:
    """``ntile`` bucket of 1-based ``position`` among ``n`` rows.

    With ``q, m = divmod(n, buckets)`` the first ``m`` buckets take ``q + 1``
    rows and the rest ``q``; with fewer rows than buckets, buckets are 1..n.
    """
    q = F.floor(n / buckets).cast("long")
    m = (n % buckets).cast("long")
    c = m * (q + 1)
    big = F.floor((position - 1) / (q + 1)) + 1
    small = m + F.floor((position - 1 - c) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= c, big).otherwise(small).cast("int")


def _distributed_ranks(
    metrics: DataFrame, orderings: Mapping[str, Ordering], partitions: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Exact ten-bucket splits without an unpartitioned window.

    The orderings are stacked as (metric, null flag, signed value, repo_id)
    rows so one ascending range sort serves all of them; ranges split ties
    by ``repo_id``, so a value shared by most repositories still spreads over
    many tasks.  Each sorted partition numbers its rows; the checkpoint fixes
    the ranges so the per-partition counts and the numbering agree; the
    counts (one row per partition and metric) give each partition's offset.
    """
    names = list(orderings)
    stacked_rows = []
    for i, name in enumerate(names):
        o = orderings[name]
        value = F.round(F.col(o.column).cast("double"), AVERAGE_DIGITS)
        null_first = not o.nulls_last
        null_flag = F.when(value.isNull(), 0 if null_first else 1).otherwise(1 if null_first else 0)
        signed = -value if o.descending else value
        stacked_rows.append(
            F.struct(
                F.lit(i).alias("metric"),
                null_flag.alias("null_flag"),
                F.coalesce(signed, F.lit(0.0)).alias("sort_value"),
            )
        )
    long = metrics.select(*groups, "repo_id", F.explode(F.array(*stacked_rows)).alias("k")).select(
        *groups, "repo_id", "k.metric", "k.null_flag", "k.sort_value"
    )
    metric = [*groups, "metric"]
    keys = [*metric, "null_flag", "sort_value", "repo_id"]
    tagged = (
        long.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("pid", F.spark_partition_id())
        .withColumn(
            "local_pos",
            F.monotonically_increasing_id() - F.col("pid").cast("long") * F.lit(1 << 33),
        )
        .checkpoint(eager=True)
    )
    # Rows are sorted by metric first, so one metric's rows in a partition
    # are contiguous, starting at that metric's smallest local position.
    counts = tagged.groupBy(*metric, "pid").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("local_pos").alias("first_pos")
    )
    before = Window.partitionBy(*metric).orderBy("pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*metric)
    offsets = counts.select(
        *metric,
        "pid",
        "first_pos",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"),
        F.sum("cnt").over(whole).alias("n"),
    )
    # One row per metric in a partition: the ranges are sorted by metric, so there
    # are at most as many as partitions and metrics together.
    positioned = tagged.join(F.broadcast(offsets), [*metric, "pid"]).select(
        *groups,
        "repo_id",
        "metric",
        bucket_of(
            F.col("offset") + F.col("local_pos") - F.col("first_pos") + 1, F.col("n")
        ).alias("bucket"),
    )
    return positioned.groupBy(*groups, "repo_id").agg(
        *[F.max(F.when(F.col("metric") == i, F.col("bucket"))).alias(n) for i, n in enumerate(names)]
    )


def decile_ranks(
    metrics: DataFrame,
    polarity: str = "descending",
    partitions: int | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Seven independent ten-bucket ranks per repository, ties by ``repo_id``, within each of ``groups``."""
    spark = metrics.sparkSession
    checkpoint_root(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _distributed_ranks(metrics, POLARITIES[polarity], partitions, groups)


def _component_sums() -> dict[str, Column]:
    return {
        "P": F.col("rank_stars") + F.col("rank_forks") + F.col("rank_watchers"),
        "A": F.col("rank_commits") + F.col("rank_contributors"),
        "R": F.col("rank_pr_speed"),
        "C": F.col("rank_pr_ratio"),
    }


# Weights of the four components, as integer points over a divisor:
# 0.2 x P x 100/30 + 0.3 x A x 100/20 + 0.3 x R x 10 + 0.2 x C x 10
# = (4P + 9A + 18R + 12C) / 6.  Ranking on integer points keeps true ties tied.
POINT_WEIGHTS = {"P": 4, "A": 9, "R": 18, "C": 12}
POINT_DIVISOR = 6


def weighted_scores(ranks: DataFrame, with_points: bool = False, groups: Sequence[str] = ()) -> DataFrame:
    """Four component scores and the weighted total per repository."""
    s = _component_sums()
    points = sum((F.lit(w) * s[k] for k, w in POINT_WEIGHTS.items()), F.lit(0))
    cols = [
        *[F.col(c) for c in groups],
        F.col("repo_id"),
        (s["P"].cast("double") * 100 / 30).alias("score_popularity"),
        (s["A"].cast("double") * 100 / 20).alias("score_activity"),
        (s["R"].cast("double") * 10).alias("score_responsiveness"),
        (s["C"].cast("double") * 10).alias("score_community"),
        (points.cast("double") / POINT_DIVISOR).alias("score_global"),
    ]
    if with_points:
        cols.append(points.cast("long").alias("points"))
    return ranks.select(*cols)


def rank_scores(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``repo_rank`` = 1 + repositories with strictly more points.

    Ties share a rank and leave gaps.  The counts per point value (a few
    hundred values at most) are a small table joined back by value; the scores
    are checkpointed first so the two branches read one computed table.
    """
    checkpoint_root(scores.sparkSession)
    scores = scores.checkpoint(eager=True)
    per_value = scores.groupBy(*groups, "points").agg(F.count(F.lit(1)).alias("cnt"))
    higher = Window.partitionBy(*groups).orderBy(F.col("points").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        *groups, "points", (F.coalesce(F.sum("cnt").over(higher), F.lit(0)) + 1).cast("long").alias("repo_rank")
    )
    return scores.join(F.broadcast(ranks), [*groups, "points"])


SCORE_COLUMNS = (
    "repo_id", "score_popularity", "score_activity", "score_responsiveness",
    "score_community", "score_global", "repo_rank",
)


def score_repositories(
    metrics: DataFrame,
    top_n: int | None = 10,
    polarity: str = "descending",
) -> DataFrame:
    """The repository ranking: scores, rank and, with ``top_n``, the best rows.

    The cut orders by score, then ``repo_id`` ascending, so ties at the cut
    resolve the same way every run.
    """
    ranks = decile_ranks(metrics, polarity=polarity)
    ranked = rank_scores(weighted_scores(ranks, with_points=True))
    if top_n is not None:
        ranked = ranked.orderBy(F.col("points").desc(), F.col("repo_id").asc()).limit(top_n)
    return ranked.select(*SCORE_COLUMNS)
