"""CSV text parsing, CSV round trips and quality checks on invented rows."""

from __future__ import annotations

import csv
import io
import os

from repopulse.operators import quality
from repopulse.plans import landing


def brute_force_records(content: str):
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return rows[0], rows[1:]


# Made-up landing files for the test: odd quoting, CRLF, header variants.
FILES = [
    ("landing/d1/pull_requests/raw_pull_requests_2026-01-02.csv",
     'repo_full_name,pr_number,user_login,title\r\n'
     'a/x,1,ann,"say ""hi"", then\rgo"\r\n'
     'a/x,2,, edge spaces \r\n'),
    ("landing/d2/pull_requests/raw_pull_requests_2026-01-03.csv",
     'PR_NUMBER,Login,OWNER_LOGIN,repo_name,extracted_by\n7,bob,o,n,job\n8,cy,,n,job\n'),
    ("landing/d3/pull_requests/raw_pull_requests_2026-01-04.csv", "pr_number,author_login\n"),
    ("landing/d4/pull_requests/raw_pull_requests_2026-01-05.csv.bak", "pr_number\n99\n"),
]


def test_resolve_columns_per_file(spark, tmp_path):
    data = tmp_path / "data"
    os.makedirs(data)
    spark.createDataFrame(
        [(p, c, None) for p, c in FILES], "path string, content string, modified_at timestamp_ntz"
    ).write.parquet(str(data / "landing_files.parquet"))
    got = sorted(tuple(r) for r in landing.resolve_columns(spark, str(data)).collect())
    assert got == [
        (FILES[0][0], 1, "ann", "a/x"),
        (FILES[0][0], 2, None, "a/x"),
        (FILES[1][0], 7, "bob", "o/n"),
        (FILES[1][0], 8, "cy", None),
    ]


def test_checks_find_planted_violations(spark):
    t = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "k string, d int")
    assert [tuple(r) for r in quality.check_unique(t, "t", "k").collect()] == [("t", "k", "a", 2)]
    nn = {r.column_name: r.failures for r in quality.check_not_null(t, "t", ["k", "d"]).collect()}
    assert nn == {"k": 1, "d": 1}
    bad = quality.check_accepted_values(t, "t", "d", [1, 2]).collect()
    assert [(r.value, r.n) for r in bad] == [("3", 1)]
    parent = spark.createDataFrame([("a",)], "k string")
    rel = quality.check_relationship(t, "t", "k", parent, "k").collect()
    assert [(r.value, r.n) for r in rel] == [("b", 1)]
    scores = spark.createDataFrame([("x", 10.0, 1), ("y", 20.0, 1)], "repo_id string, score_global double, repo_rank long")
    assert [r.repo_id for r in quality.check_ranking(scores).collect()] == ["x"]


def test_union_by_name_and_glob_scan_read_every_record(spark, sf_dir):
    files = spark.read.parquet(os.path.join(sf_dir, "landing_files.parquet")).collect()
    lines = {
        entity: sum(
            len(brute_force_records(f.content)[1])
            for f in files if f.path.endswith(".csv") and f"/{entity}/" in f.path
        )
        for entity in ("commits", "pull_requests")
    }
    assert landing.csv_glob_scan(spark, sf_dir).count() == lines["commits"]
    assert landing.csv_union_by_name(spark, sf_dir).count() == lines["pull_requests"]
    assert landing.resolve_columns(spark, sf_dir).count() == lines["pull_requests"]
