"""Stored tables over several sessions: commits, unfinished runs, row counts and marks."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from repopulse.plans.loads import Landing
from repopulse.schemas import ddl
from repopulse.sources.store import TableStore


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def reopened(store):
    return TableStore(store.spark, store.root, existing=True)


def numbers(store, name="t"):
    return sorted(row[0] for row in store.read(name).collect())


def test_a_reopened_store_has_what_was_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not reopened(store).exists("t")
    store.replace("t", spark.range(3))
    assert not reopened(store).exists("t")
    store.commit()
    assert numbers(reopened(store)) == [0, 1, 2]
    store.append("t", spark.range(10, 12), run=1)
    store.replace("other", spark.range(1))
    later = reopened(store)  # the second run was not committed
    assert numbers(later) == [0, 1, 2] and not later.exists("other") and later.state("t").row_count == 3
    later.append("t", spark.range(20, 21), run=1)  # and is done again
    later.commit()
    assert numbers(reopened(store)) == [0, 1, 2, 20]


def test_an_emptied_table_stays_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    store.commit()
    store.replace("t", spark.range(0))
    assert numbers(reopened(store)) == [0, 1, 2]
    store.commit()
    assert numbers(reopened(store)) == [] and reopened(store).state("t").row_count == 0


def test_superseded_versions_are_overwritten(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in range(6):
        store = reopened(store)
        store.replace("t", spark.range(n, 2 * n), run=n)
        store.commit()
        assert numbers(reopened(store)) == list(range(n, 2 * n))
    assert len(list((tmp_path / "t").glob("version=*"))) == 2


@pytest.fixture
def made_up_landing(spark):
    """Made-up rows of a history file and of the first two days."""
    files = ["raw/raw_{}_history.csv", "x/raw_{}_2026-01-01.csv", "incremental/raw_{}_2026-01-02.csv"]
    tables = {"raw_commits": [], "raw_pull_requests": [], "raw_repositories": []}
    for day, file in enumerate(files, 1):
        for i in range(day, day + 3):
            late = at(day, i) if i % 2 else at(1)
            tables["raw_commits"].append({"repo_full_name": "o/r", "sha": f"s{i}", "author_date": late, "source_file": file.format("commits")})
            tables["raw_pull_requests"].append(
                {"repo_full_name": "o/r", "pr_number": i, "created_at": late, "source_file": file.format("pull_requests")}
            )
        tables["raw_repositories"].append(
            {"full_name": "o/r", "updated_at": at(day), "source_file": file.format("repositories")}
        )
    return Landing({name: spark.createDataFrame(rows, ddl(name)) for name, rows in tables.items()})


def test_a_large_file_has_several_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("repopulse.sources.store.ROW_GROUP_BYTES", 2**17)
    TableStore(spark, str(tmp_path)).replace("t", spark.range(100_000).selectExpr("hex(hash(id)) AS n").coalesce(1))
    (file,) = (tmp_path / "t").rglob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
