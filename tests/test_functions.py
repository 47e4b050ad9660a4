"""Column helpers on small invented values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from repopulse.functions import file_batch, file_order, hour_boundaries, is_truthy_flag, iso_day
from repopulse.functions.dates import iso_timestamp_utc
from repopulse.functions.text import resolve_column


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_hour_boundaries_count_crossed_hours(spark):
    pairs = [
        ("2026-01-11 10:59:00", "2026-01-11 11:01:00", 1),
        ("2026-01-11 11:00:00", "2026-01-11 11:59:59", 0),
        ("2026-01-11 23:30:00", "2026-01-12 00:10:00", 1),
        ("2026-01-12 00:00:00", "2026-01-13 00:00:00", 24),
        ("2026-01-12 05:00:00", "2026-01-11 07:00:00", -22),
        ("2024-02-28 12:00:00", "2024-03-01 12:00:00", 48),
    ]
    df = spark.createDataFrame([(ts(a), ts(b), n) for a, b, n in pairs], "a timestamp_ntz, b timestamp_ntz, n long")
    got = [(r.h, r.n) for r in df.select(hour_boundaries("a", "b").alias("h"), "n").collect()]
    assert all(h == n for h, n in got)
    nulls = spark.createDataFrame([(None, ts("2026-01-01 00:00:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert nulls.select(hour_boundaries("a", "b").alias("h")).first().h is None


def test_truthy_flag_spellings(spark):
    cases = [("True", True), ("true", True), ("t", True), ("1", True), ("yes", True), ("Y", True),
             ("TRUE", True), (" True", False), ("False", False), ("0", False), ("no", False),
             ("", False), (None, False), ("f", False)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    assert all(r.got == r.want for r in df.select(is_truthy_flag("v").alias("got"), "want").collect())


def test_iso_day_accepts_iso_forms_only(spark):
    cases = [
        ("2026-01-05T10:00:00Z", dt.date(2026, 1, 5)),
        ("2026-01-05", dt.date(2026, 1, 5)),
        ("2026-01-05T23:30:00-08:00", dt.date(2026, 1, 5)),
        ("2026-02-30T10:00:00Z", None),
        ("20260105", None),
        ("not-a-date", None),
        ("", None),
        (None, None),
        ("2026-01-05 10:00:00", None),
    ]
    df = spark.createDataFrame(cases, "t string, want date")
    assert all(r.got == r.want for r in df.select(iso_day("t").alias("got"), "want").collect())


def test_iso_timestamp_to_utc(spark):
    cases = [
        ("2026-01-05T10:00:00Z", ts("2026-01-05 10:00:00")),
        ("2026-01-05T10:00:00+02:00", ts("2026-01-05 08:00:00")),
        ("2026-01-05T23:30:00-08:00", ts("2026-01-06 07:30:00")),
        ("2026-01-05", ts("2026-01-05 00:00:00")),
        ("2026-02-30T10:00:00Z", None),
        ("garbage", None),
    ]
    df = spark.createDataFrame(cases, "t string, want timestamp_ntz")
    assert all(r.got == r.want for r in df.select(iso_timestamp_utc("t").alias("got"), "want").collect())


def test_file_order_history_then_days_regular_first(spark):
    files = [
        "incremental/raw_commits_2026-01-02.csv",
        "commits/raw_commits_2026-01-02.csv",
        "raw/raw_commits_history.csv",
        "commits/raw_commits_2026-01-01.csv",
        "incremental/raw_commits_2026-01-01.csv",
    ]
    df = spark.createDataFrame([(f,) for f in files], "f string")
    ordered = [r.f for r in df.orderBy(file_order("f")).collect()]
    assert ordered == [
        "raw/raw_commits_history.csv",
        "commits/raw_commits_2026-01-01.csv",
        "incremental/raw_commits_2026-01-01.csv",
        "commits/raw_commits_2026-01-02.csv",
        "incremental/raw_commits_2026-01-02.csv",
    ]
    assert df.select(file_batch("f").alias("b")).distinct().count() == 3


def test_resolve_column_picks_a_column_not_a_value(spark):
    df = spark.createDataFrame([(None, "x"), ("a", "y")], "USER_LOGIN string, login string")
    got = [r.u for r in df.select(resolve_column(df, ["user_login", "author_login", "login"]).alias("u")).collect()]
    assert got == [None, "a"]
    split = spark.createDataFrame([("o", "n"), (None, "n")], "owner_login string, repo_name string")
    got = [r.r for r in split.select(
        resolve_column(split, ["repo_full_name", "full_name", ("owner_login", "repo_name")]).alias("r")
    ).collect()]
    assert got == ["o/n", None]
    none = spark.createDataFrame([(1,)], "x int")
    assert none.select(resolve_column(none, ["license_name"]).alias("l")).first().l is None


def test_cut_counts_code_points(spark):
    from repopulse.functions import cut

    df = spark.createDataFrame([("é😀abc",)], "s string")
    assert df.select(cut("s", 2).alias("c")).first().c == "é😀"
    assert df.select(F.length(cut("s", 200)).alias("n")).first().n == 5
