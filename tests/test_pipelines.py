"""Laws of the jobs without a fixed output, and plan properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from repopulse.plans import loads, models, pipeline


def test_payloads_to_ranking_is_a_consistent_top_ten(spark, sf_dir):
    ranking = pipeline.json_to_ranking(spark, sf_dir).collect()
    assert 0 < len(ranking) <= 10
    best = max(r.score_global for r in ranking)
    assert all(r.score_global == best for r in ranking if r.repo_rank == 1)
    assert [r.score_global for r in ranking] == sorted((r.score_global for r in ranking), reverse=True)
    for r in ranking:
        expected = 0.2 * r.score_popularity + 0.3 * r.score_activity + 0.3 * r.score_responsiveness + 0.2 * r.score_community
        assert abs(r.score_global - expected) < 1e-9


def test_daily_refresh_reports_every_step(spark, sf_dir):
    report = pipeline.daily_refresh(spark, sf_dir).collect()
    steps = {}
    for r in report:
        steps.setdefault(r.step, []).append(r)
    assert {r.table_name: r.detail for r in steps["load"]} == {
        "raw_repositories": "REPLACE", "raw_commits": "APPEND",
        "raw_pull_requests": "APPEND", "raw_issues": "APPEND",
    }
    assert len(steps["test"]) == 33
    assert {r.table_name for r in steps["gold"]} == {
        "dim_repository", "dim_contributor", "dim_date", "fact_repo_activity", "scoring_repositories",
    }
    assert steps["snapshot"][0].row_count > 0


def test_incremental_fact_never_exceeds_full_fact(spark, sf_dir):
    full = models.fact_repo_activity(spark, sf_dir).select(
        "repo_id", "activity_date", F.col("commits_count").alias("full")
    )
    incremental = loads.fact_repo_activity_incremental(spark, sf_dir)
    joined = incremental.join(full, ["repo_id", "activity_date"], "left")
    assert joined.where(F.coalesce(F.col("full"), F.lit(0)) < F.col("commits_count")).count() == 0


def test_fact_counts_add_up_to_dated_commits(spark, sf_dir):
    fact_total = models.fact_repo_activity(spark, sf_dir).agg(F.sum("commits_count")).first()[0]
    dated = models.stg_commits(spark, sf_dir).where(F.col("author_date").isNotNull()).count()
    assert fact_total == dated


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_and_pushes_down(spark, sf_dir):
    plan = _plan(models.compose_fact(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(sha)]" in plan
    assert "PushedFilters: [IsNotNull(pr_number)]" in plan
    assert "message" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "SinglePartition" not in plan


def test_contributor_plan_combines_before_shuffle(spark, sf_dir):
    plan = _plan(models.compose_contributors(spark, sf_dir))
    # Partial aggregation on (login, repository) runs before the first exchange.
    assert plan.count("HashAggregate") >= 4
    assert "SinglePartition" not in plan
