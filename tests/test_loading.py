"""Load strategies, merges and history on small invented batches."""

from __future__ import annotations

import datetime as dt

from repopulse.operators import loading

SCHEMA = "sha string, v int"


def d(day: int, h: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, h)


def t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def test_append_new_keeps_stored_rows_and_null_keys(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA)
    incoming = spark.createDataFrame([("a", 2), ("c", 2), ("c", 2), (None, 2)], SCHEMA)
    got = sorted(loading.append_new(stored, incoming, ["sha"]).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", 1), ("b", 1), ("c", 2), ("c", 2), (None, 2)], key=str)
    # Loading the same batch again adds only the NULL-key row once more.
    again = loading.new_rows(loading.append_new(stored, incoming, ["sha"]), incoming, ["sha"])
    assert [tuple(r) for r in again.collect()] == [(None, 2)]


def test_likely_matches_keeps_all_matches_and_little_else(spark):
    stored = spark.range(20_000).selectExpr("nullif(id, 7) AS n", "'x' AS repo")
    run = spark.createDataFrame([(5, "x"), (19_999, "x"), (None, "x"), (5, "y")], "n int, repo string")
    kept = [row.n for row in loading.likely_matches(stored, run, ["n", "repo"]).collect()]
    assert {5, 19_999, None} <= set(kept) and len(kept) < 20


def test_likely_matches_of_a_large_run_let_few_others_pass(spark, monkeypatch):
    monkeypatch.setattr(loading, "SHORT_HASHES", 2**10)
    stored, run = spark.range(20_000), spark.range(19_700, 20_000)
    kept = {row.id for row in loading.likely_matches(stored, run, ["id"]).collect()}
    assert kept >= set(range(19_700, 20_000)) and len(kept) < 300 + 19_700 * 0.05


def test_upsert_replaces_by_composite_key(spark):
    schema = "repo string, n long, state string"
    stored = spark.createDataFrame([("x/a", 1, "open"), ("x/a", 2, "open"), ("x/b", 1, "open"), ("x/a", None, "open")], schema)
    incoming = spark.createDataFrame([("x/a", 1, "closed"), ("x/a", 1, "closed"), ("x/c", 9, "open")], schema)
    got = sorted(tuple(r) for r in loading.upsert(stored, incoming, ["repo", "n"]).collect() if r.n is not None)
    assert got == [("x/a", 1, "closed"), ("x/a", 1, "closed"), ("x/a", 2, "open"), ("x/b", 1, "open"), ("x/c", 9, "open")]
