"""A worked example, end to end: invented repositories, commits and pull
requests whose fact, contributor dimension and ranking were derived by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from repopulse.operators import marts, scoring, staging

AS_OF = dt.date(2026, 2, 10)


def jan(day: int, hh: int, mm: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, hh, mm)


@pytest.fixture(scope="module")
def example(spark):
    repos = spark.createDataFrame(
        [
            ("acme/alpha", 300, 30, 300, False),
            ("acme/beta", 200, 20, 200, False),
            ("zeta/gamma", 100, 10, 100, False),
            ("zeta/old", 900, 90, 900, True),
        ],
        "full_name string, stargazers_count bigint, forks_count bigint, watchers_count bigint, archived boolean",
    )
    latest = repos.selectExpr(
        "full_name", "cast(null as string) as description", "cast(null as string) as language",
        "timestamp_ntz'2020-01-01 00:00:00' as created_at", "cast(null as timestamp_ntz) as updated_at",
        "cast(null as timestamp_ntz) as pushed_at", "stargazers_count", "watchers_count",
        "cast(0 as bigint) as open_issues_count", "forks_count", "cast(0 as bigint) as size",
        "cast(null as string) as license_name", "cast(null as string) as default_branch",
        "cast(null as boolean) as has_wiki", "cast(null as boolean) as has_pages", "archived",
    )
    commits = spark.createDataFrame(
        [
            ("acme/alpha", "c1", "ann", jan(11, 0, 0)),
            ("acme/alpha", "c2", "bob", jan(11, 23, 59)),
            ("acme/alpha", "c3", "ann", jan(12, 9, 0)),
            ("acme/beta", "c4", None, jan(12, 10, 0)),
            ("acme/beta", "c5", "unknown", jan(12, 11, 0)),
            ("acme/beta", "c6", "ann", jan(10, 23, 59)),
            ("acme/alpha", None, "bob", jan(12, 12, 0)),
        ],
        "repo_full_name string, sha string, author_login string, author_date timestamp_ntz",
    ).selectExpr("*", "author_date as committer_date", "'m' as message")
    prs = spark.createDataFrame(
        [
            ("acme/alpha", 1, "ann", jan(11, 10, 59), jan(11, 11, 1), jan(11, 11, 1)),
            ("acme/alpha", 2, "cy", jan(11, 12, 0), jan(11, 15, 59), None),
            ("acme/alpha", 3, "bob", jan(13, 8, 0), None, None),
            ("acme/beta", 1, "cy", jan(12, 0, 0), jan(13, 0, 0), jan(13, 0, 0)),
        ],
        "repo_full_name string, pr_number bigint, user_login string, created_at timestamp_ntz, "
        "closed_at timestamp_ntz, merged_at timestamp_ntz",
    ).selectExpr("*", "cast(null as boolean) as draft")
    stg_commits = staging.clean_commits(commits)
    stg_prs = staging.clean_pull_requests(prs)
    stg_repos = staging.clean_repositories(latest, AS_OF)
    fact = marts.fact_repo_activity(stg_commits, stg_prs)
    dim_repo = marts.dim_repository(stg_repos)
    return {"commits": stg_commits, "prs": stg_prs, "fact": fact, "dim_repo": dim_repo}


def test_fact(example):
    rows = {
        (r.repo_id, r.date_id): (r.commits_count, r.unique_committers, r.prs_opened, r.prs_merged, r.avg_pr_close_hours)
        for r in example["fact"].collect()
    }
    assert rows == {
        ("acme/alpha", 20260111): (2, 2, 2, 1, 2.0),
        ("acme/alpha", 20260112): (1, 1, 0, 0, None),
        ("acme/alpha", 20260113): (0, 0, 1, 0, None),
        ("acme/beta", 20260110): (1, 1, 0, 0, None),
        ("acme/beta", 20260112): (2, 2, 1, 1, 24.0),
    }


def test_contributors(example):
    dim = marts.dim_contributor(example["commits"], example["prs"])
    rows = {r.login: (r.first_contribution_at, r.repos_contributed_to, r.total_activities) for r in dim.collect()}
    assert rows == {
        "ann": (jan(10, 23, 59), 2, 4),
        "bob": (jan(11, 23, 59), 1, 2),
        "cy": (jan(11, 12, 0), 2, 2),
        "unknown": (jan(12, 11, 0), 1, 1),
    }


def test_ranking(example):
    metrics = scoring.repository_metrics(example["dim_repo"], example["fact"], AS_OF)
    scores = scoring.score_repositories(metrics, top_n=None)
    got = {
        r.repo_id: (r.score_popularity, r.score_activity, r.score_responsiveness, r.score_community,
                    round(r.score_global, 9), r.repo_rank)
        for r in scores.collect()
    }
    assert got == {
        "zeta/gamma": (30.0, 30.0, 30.0, 30.0, 30.0, 1),
        "acme/alpha": (10.0, 10.0, 20.0, 20.0, 15.0, 2),
        "acme/beta": (20.0, 20.0, 10.0, 10.0, 15.0, 2),
    }


def test_calendar(spark):
    cal = marts.dim_date(spark, AS_OF)
    assert cal.count() == 1827
    first = cal.orderBy("full_date").first()
    assert first.full_date == dt.date(2021, 2, 10)
    sunday = cal.where("full_date = date'2026-01-11'").first()
    assert (sunday.day_of_week, sunday.day_name, sunday.is_weekend) == (0, "Sunday", True)
