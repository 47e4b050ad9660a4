"""Selecting tracked repositories and routing rows to landing batches.

A landing batch is ``'history'`` or one ``YYYY-MM-DD`` day.  Routing is a
narrow ``when`` on the lenient day of a date text, so it runs inside the
scan's codegen stage; manifests left-join counts to a generated spine of
batches, so a day without rows still reports 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import file_batch, iso_day
from repopulse.functions.files import HISTORY_BATCH

# The extract windows: history up to the cut-off day, then one file per day.
HISTORY_START = dt.date(2025, 10, 1)
HISTORY_END = dt.date(2025, 12, 31)
HISTORY_DAYS = 91
DAILY_DAYS = 41


def select_repositories(
    df: DataFrame, tracked: DataFrame, column: str = "repo_full_name", tracked_column: str = "full_name"
) -> DataFrame:
    """Rows whose repository is tracked (exact match).

    A left semi join never multiplies rows, so a name listed twice adds
    nothing.  Spark broadcasts the tracked list when its measured size is
    under the broadcast threshold and shuffles otherwise; adaptive skew
    handling splits a hot repository's partition in the shuffled plan.
    """
    names = tracked.select(F.col(tracked_column).alias(column)).where(F.col(column).isNotNull())
    return df.join(names, column, "left_semi")


def filter_date_range(
    df: DataFrame, column: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Rows dated within ``[start, end]`` and rows whose date text is undated."""
    day = iso_day(column)
    return df.where(day.isNull() | day.between(F.lit(start), F.lit(end)))


def batch_of(
    date_text: Column | str,
    ref_date: dt.date = HISTORY_END,
    history_days: int = HISTORY_DAYS,
    daily_days: int = DAILY_DAYS,
) -> Column:
    """``'history'`` for undated rows and days in ``[ref - history_days, ref]``,
    the ISO day for days in ``(ref, ref + daily_days]``, NULL otherwise."""
    day = iso_day(date_text)
    start = ref_date - dt.timedelta(days=history_days)
    end = ref_date + dt.timedelta(days=daily_days)
    return (
        F.when(day.isNull() | day.between(F.lit(start), F.lit(ref_date)), F.lit(HISTORY_BATCH))
        .when((day > F.lit(ref_date)) & (day <= F.lit(end)), F.date_format(day, "yyyy-MM-dd"))
    )


def split_history_daily(
    df: DataFrame,
    column: str,
    ref_date: dt.date = HISTORY_END,
    history_days: int = HISTORY_DAYS,
    daily_days: int = DAILY_DAYS,
) -> DataFrame:
    """Add a ``batch`` column and drop rows that fall in no batch."""
    routed = df.withColumn("batch", batch_of(column, ref_date, history_days, daily_days))
    return routed.where(F.col("batch").isNotNull())


def batch_spine(
    spark: SparkSession, ref_date: dt.date = HISTORY_END, daily_days: int = DAILY_DAYS
) -> DataFrame:
    """``'history'`` plus each daily batch, one row each (1 + daily_days rows)."""
    first = ref_date + dt.timedelta(days=1)
    last = ref_date + dt.timedelta(days=daily_days)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("batch"))
    return spark.range(1).select(F.lit(HISTORY_BATCH).alias("batch")).unionByName(days)


def batch_counts(routed: DataFrame, spine: DataFrame) -> DataFrame:
    """Rows per batch over the full spine, 0 where a batch is empty."""
    counts = routed.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    return spine.join(counts, "batch", "left").select(
        "batch", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def landed_manifest(raw_tables: dict[str, DataFrame], spine: DataFrame) -> DataFrame:
    """Rows and distinct files per entity and batch of the landed tables.

    The batch is read from ``source_file``; every entity gets every batch of
    the spine, with zeros where nothing landed.
    """
    parts = []
    for entity, raw in raw_tables.items():
        per_batch = (
            raw.select(file_batch("source_file").alias("batch"), "source_file")
            .groupBy("batch")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("source_file").alias("files"),
            )
        )
        parts.append(
            spine.join(per_batch, "batch", "left").select(
                F.lit(entity).alias("entity"),
                "batch",
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
