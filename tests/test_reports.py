"""Maintainers' reports on invented rows with results derived by hand."""

from __future__ import annotations

import datetime as dt

from repopulse.operators import reports

PULL_REQUEST = (
    "repo_full_name string, pr_number bigint, user_login string, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "closed_at timestamp_ntz, merged_at timestamp_ntz, source_file string"
)
ISSUE = (
    "repo_full_name string, issue_number bigint, is_pull_request string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, closed_at timestamp_ntz, labels string, source_file string"
)
COMMIT = "repo_full_name string, sha string, author_login string, author_date timestamp_ntz"


def jan(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, day, hour)


def landed(folder: str, day: int) -> str:
    return f"{folder}/raw_x_2026-01-{day:02d}.csv"


def pull_requests(spark):
    rows = [
        ("a/b", 1, "ann", jan(2, 9), jan(2), None, None, landed("pull_requests", 3)),
        ("a/b", 1, "ann", jan(2, 9), jan(3), jan(3, 8), None, landed("incremental", 3)),
        ("a/b", 1, "ann", None, jan(4), None, None, landed("updates", 3)),  # opened again
        ("a/b", 2, "bob", jan(2), jan(2), jan(1), jan(1), landed("pull_requests", 3)),  # closed before it was opened
        ("a/b", None, "bob", jan(2), jan(2), None, None, landed("pull_requests", 3)),
        ("c/d", 1, None, None, None, None, None, landed("pull_requests", 3)),
    ]
    return spark.createDataFrame(rows + rows[:2], PULL_REQUEST)


def issues(spark):
    rows = [
        ("a/b", 7, "no", jan(1), jan(1), None, '["bug"]', landed("issues", 2)),
        ("a/b", 7, "no", jan(1), jan(3), jan(3), '["bug", "Bug", "bug"]', landed("issues", 4)),
        ("a/b", 8, None, jan(2), jan(3), jan(2, 5), '["bug"]', landed("issues", 4)),
        ("c/d", 8, "", jan(3), jan(3), None, "[]", landed("issues", 4)),
        ("c/d", 9, "", jan(3), jan(3), None, "no array", landed("issues", 4)),
        ("c/d", 10, "True", jan(3), jan(3), None, '["bug"]', landed("issues", 4)),
    ]
    return spark.createDataFrame(rows + rows, ISSUE)


def test_pull_request_lifecycle(spark):
    found = {tuple(row) for row in reports.pull_request_lifecycle(pull_requests(spark)).collect()}
    assert found == {
        ("a/b", 1, "open", "open", jan(2, 9), jan(3, 8), 23, True),
        ("a/b", 2, "closed", "closed", jan(2), jan(1), -24, False),
        ("c/d", 1, "open", "open", None, None, None, False),
    }


def test_open_backlog_daily(spark):
    first, last = dt.date(2026, 1, 2), dt.date(2026, 1, 4)
    found = reports.open_backlog_daily(issues(spark), pull_requests(spark), first, last).collect()
    assert {(row.repo_full_name, row.kind, row.day.day): tuple(row)[3:] for row in found} == {
        ("a/b", "issue", 2): (1, 1, 1), ("a/b", "issue", 3): (0, 1, 0), ("a/b", "issue", 4): (0, 0, 0),
        ("c/d", "issue", 2): (0, 0, 0), ("c/d", "issue", 3): (2, 0, 2), ("c/d", "issue", 4): (0, 0, 2),
        # The first pull request has no opening time in its last landing.
        ("a/b", "pull_request", 2): (1, 1, 0), ("a/b", "pull_request", 3): (0, 0, 0),
        ("a/b", "pull_request", 4): (0, 0, 0),
    }


def commits(spark):
    rows = [("a/b", str(i), login, jan(1, month=month)) for i, (login, month) in enumerate(
        [("ann", 1), ("ann", 3), ("bob", 1), ("cid", 2), ("Unknown", 4), (None, 4), ("dee", 1), ("dee", 3)]
    )]
    return spark.createDataFrame(rows + rows[:3] + [("c/d", "1", "ann", None), ("c/d", None, "bob", None)], COMMIT)


def test_contributor_retention(spark):
    found = {tuple(row) for row in reports.contributor_retention(commits(spark), pull_requests(spark).limit(0)).collect()}
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert found == {
        (january, 0, 3, 3, 1.0), (january, 1, 3, 0, 0.0), (january, 2, 3, 2, 2 / 3),
        (february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0),
    }


def test_repository_bus_factor(spark):
    found = {tuple(row) for row in reports.repository_bus_factor(commits(spark)).collect()}
    assert found == {("a/b", 4, 6, 2, 2 / 6), ("c/d", 1, 1, 1, 1.0)}


def test_issue_label_report(spark):
    found = {tuple(row) for row in reports.issue_label_report(issues(spark)).collect()}
    assert found == {("bug", 2, 0, 1, 26.5), ("Bug", 1, 0, 1, 48.0), (None, 2, 2, 1, None)}


def test_rows_without_a_key_are_no_activity(spark):
    commits = spark.createDataFrame(
        [("a", "ann", jan(5)), (None, "bob", jan(5)), (None, "ann", jan(5, month=2))], "sha string, author_login string, author_date timestamp_ntz"
    )
    pulls = spark.createDataFrame([(None, "eve", jan(6))], "pr_number long, user_login string, created_at timestamp_ntz")
    found = reports.contributor_retention(commits, pulls).collect()
    assert [tuple(row) for row in found] == [(dt.date(2026, 1, 1), 0, 1, 1, 1.0)]


def test_repository_profiles(spark):
    repositories = spark.createDataFrame(
        [(name, "text", "Go", 5) for name in ("a/b", "c/d", "e/f")], "repo_id string, description string, language string, stars_count int"
    )
    ranks = spark.createDataFrame([("a/b", 50.0, 1), ("c/d", 40.0, 2)], "repo_id string, score_global double, repo_rank long")
    backlog = spark.createDataFrame(
        [("a/b", "issue", 3), ("a/b", "pull_request", 1)], "repo_full_name string, kind string, open_items long"
    )
    weeks = dt.date(2025, 12, 29), dt.date(2026, 1, 12)
    found = reports.repository_profiles(repositories, ranks, commits(spark), backlog, *weeks).collect()
    page = {row.repo_id: row for row in found}
    assert page.keys() == {"a/b", "c/d"}
    assert [tuple(a) for a in page["a/b"].top_authors] == [("ann", 2), ("dee", 2), ("bob", 1), ("cid", 1)]
    assert [tuple(w) for w in page["a/b"].weekly_commits] == [(weeks[0], 3), (dt.date(2026, 1, 5), 0), (weeks[1], 0)]
    assert (page["a/b"].open_issues, page["a/b"].open_pull_requests) == (3, 1)
    assert [tuple(a) for a in page["c/d"].top_authors] == [("ann", 1)]  # by a commit without a date
    assert (page["c/d"].open_issues, [w.commits for w in page["c/d"].weekly_commits]) == (0, [0, 0, 0])
