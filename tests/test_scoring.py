"""Ten-bucket ranks are those of Spark's ntile window."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from repopulse.operators import scoring
from repopulse.plans import models

METRIC_SCHEMA = (
    "repo_id string, stargazers_count int, forks_count int, watchers_count int, "
    "recent_commits long, recent_contributors long, avg_pr_close_hours double, pr_merge_ratio double"
)

small = st.integers(min_value=0, max_value=3)
row = st.tuples(small, small, small, small, small, st.one_of(st.none(), st.sampled_from([0.5, 2.0, 7.0])),
                st.sampled_from([0.0, 0.5, 1.0]))


def ntile_ranks(metrics, polarity="descending"):
    def order(o):
        column = F.col(o.column)
        if o.descending:
            return column.desc_nulls_last() if o.nulls_last else column.desc_nulls_first()
        return column.asc_nulls_last() if o.nulls_last else column.asc_nulls_first()

    ranks = [
        F.ntile(10).over(Window.orderBy(order(o), "repo_id")).alias(name)
        for name, o in scoring.POLARITIES[polarity].items()
    ]
    return sorted(metrics.select("repo_id", *ranks).collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=37))
def test_distributed_ranks_equal_window(spark, rows):
    data = [(f"r{i:03d}",) + r for i, r in enumerate(rows)]
    metrics = spark.createDataFrame(data, METRIC_SCHEMA)
    for polarity in ("descending", "higher_is_better"):
        window = ntile_ranks(metrics, polarity)
        dist = sorted(scoring.decile_ranks(metrics, polarity, partitions=3).collect())
        assert window == dist


def test_distributed_ranks_on_landed_data(spark, sf_dir):
    metrics = models.repository_metrics(spark, sf_dir)
    window = ntile_ranks(metrics)
    dist = sorted(scoring.decile_ranks(metrics, partitions=5).collect())
    assert window == dist


def test_bucket_sizes_follow_ntile(spark):
    # 23 rows: the first three buckets take 3 rows, the other seven take 2.
    data = [(f"r{i:02d}", i, 0, 0, 0, 0, None, 0.0) for i in range(23)]
    metrics = spark.createDataFrame(data, METRIC_SCHEMA)
    ranks = scoring.decile_ranks(metrics, partitions=4)
    sizes = sorted(r["count"] for r in ranks.groupBy("rank_stars").count().collect())
    assert sizes == [2] * 7 + [3] * 3


def test_flagship_plan_has_no_python_udf(spark, sf_dir):
    plan = models.scoring_repositories(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
