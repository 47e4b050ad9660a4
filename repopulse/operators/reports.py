"""Reports for maintainers: pull-request lifecycles, backlog, contributors, labels.

Landing tables hold an item again whenever it was extracted again.  The reports
count an item once, so repeated rows and their order change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import file_order, hour_boundaries, is_truthy_flag
from repopulse.operators.marts import EXCLUDED_LOGINS


def pull_request_lifecycle(landed: DataFrame) -> DataFrame:
    """Per pull request: first and last landed state, hours to the first close, reopened or not.

    A landing file shows one state of a pull request, that of its row updated last.
    """
    pull_request = ["repo_full_name", "pr_number"]
    states = (
        landed.where("pr_number IS NOT NULL")
        .groupBy(*pull_request, "source_file")
        .agg(F.max(F.struct("updated_at", "closed_at", "created_at")).alias("row"))
        .select(
            *pull_request, "row.created_at", "row.closed_at",
            F.struct(file_order("source_file").alias("rank"), "source_file").alias("landing"),
            F.when(F.col("row.closed_at").isNull(), "open").otherwise("closed").alias("state"),
        )
    )
    landing, closed = F.col("landing"), F.col("state") == "closed"
    return (
        states.groupBy(*pull_request)
        .agg(
            F.min_by("state", "landing").alias("first_state"),
            F.max_by("state", "landing").alias("last_state"),
            F.min("created_at").alias("created_at"),
            F.min("closed_at").alias("first_closed_at"),
            F.min(F.when(closed, landing)).alias("first_closed"),
            F.max(F.when(~closed, landing)).alias("last_open"),
        )
        .select(
            *pull_request, "first_state", "last_state", "created_at", "first_closed_at",
            hour_boundaries("created_at", "first_closed_at").alias("hours_to_first_close"),
            F.coalesce(F.col("first_closed") < F.col("last_open"), F.lit(False)).alias("reopened"),
        )
    )


def open_backlog_daily(issues: DataFrame, pull_requests: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Issues and pull requests opened, closed and left open, per repository and day from ``first`` to ``last``."""
    rows = _issues_only(issues).select(
        "repo_full_name", F.lit("issue").alias("kind"), F.col("issue_number").alias("number"), "source_file",
        "updated_at", "closed_at", F.lit(None).cast("timestamp_ntz").alias("merged_at"), "created_at",
    ).unionByName(
        pull_requests.where("pr_number IS NOT NULL").select(
            "repo_full_name", F.lit("pull_request").alias("kind"), F.col("pr_number").alias("number"), "source_file",
            "updated_at", "closed_at", "merged_at", "created_at",
        )
    )
    items = _last_landed(
        rows, ["repo_full_name", "kind", "number"], ["updated_at", "closed_at", "merged_at", "created_at"]
    ).where("created_at IS NOT NULL")
    opened = F.to_date("created_at")
    closed = F.greatest(F.to_date(F.coalesce("merged_at", "closed_at")), opened)
    closed = F.when(F.coalesce("merged_at", "closed_at").isNotNull(), closed)

    # What happened before the first day is carried into it from the day before.
    day_before, day_after = F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=1))
    inside = lambda day: F.least(F.greatest(day, day_before), day_after)
    event = lambda day, is_open: F.struct(
        inside(day).alias("day"), F.lit(int(is_open)).alias("opened"), F.lit(int(not is_open)).alias("closed")
    )
    events = F.when(closed.isNull(), F.array(event(opened, True))).otherwise(
        F.array(event(opened, True), event(closed, False))
    )
    key = ["repo_full_name", "kind"]
    happened = items.select(*key, F.inline(events)).groupBy(*key, "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    calendar = happened.select(*key).distinct().select(
        *key, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
        F.lit(0).cast("long").alias("opened"), F.lit(0).cast("long").alias("closed"),
    )
    so_far = Window.partitionBy(*key).orderBy("day")  # one row a day
    return (
        happened.unionByName(calendar)
        .groupBy(*key, "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("open_items", F.sum(F.col("opened") - F.col("closed")).over(so_far))
        .where(F.col("day").between(first, last))
    )


def contributor_retention(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Contributors by the month of their first activity, and how many of them are active in each later month.

    Rows without a sha or number are no activity, as in the contributor dimension.
    """
    month = lambda at: F.trunc(F.to_date(at), "month").alias("month")
    activity = (
        commits.where("sha IS NOT NULL").select(F.col("author_login").alias("login"), month("author_date"))
        .unionByName(pull_requests.where("pr_number IS NOT NULL").select(F.col("user_login").alias("login"), month("created_at")))
        .where(_is_contributor("login") & F.col("month").isNotNull())
    )
    active = (
        activity.groupBy("login")
        .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count("*").alias("active_contributors"))
    )
    last_month = active.select(F.max("month")).scalar()
    months = F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))
    cohorts = active.where("month = cohort_month").select(
        "cohort_month", F.col("active_contributors").alias("cohort_size"), F.explode(months).alias("month")
    )
    count = F.coalesce("active_contributors", F.lit(0))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        count.alias("active_contributors"),
        (count / F.col("cohort_size")).alias("retention"),
    )


def repository_bus_factor(commits: DataFrame) -> DataFrame:
    """The smallest number of authors who hold half of a repository's commits.

    Authors are summed up by their number of commits first, so that a repository
    with very many authors still makes few rows.
    """
    by_author = _commits_by_author(commits)
    repository = Window.partitionBy("repo_id")
    busiest_first = repository.orderBy(F.desc("each"))
    return (
        by_author.groupBy("repo_id", "each").agg(F.count("*").alias("n"))
        .select(
            "repo_id", "each", "n",
            F.sum("n").over(repository).alias("authors"),
            F.sum(F.col("n") * F.col("each")).over(repository).alias("commits"),
            F.max("each").over(repository).alias("top"),
            (F.sum("n").over(busiest_first) - F.col("n")).alias("authors_before"),
            (F.sum(F.col("n") * F.col("each")).over(busiest_first) - F.col("n") * F.col("each")).alias("before"),
        )
        .where("2 * before < commits AND 2 * (before + n * each) >= commits")
        .select(
            "repo_id", "authors", "commits",
            F.expr("authors_before + (commits - 2 * before + 2 * each - 1) DIV (2 * each)").alias("bus_factor"),
            (F.col("top") / F.col("commits")).alias("top_author_share"),
        )
    )


def repository_profiles(
    repositories: DataFrame, ranks: DataFrame, commits: DataFrame, backlog: DataFrame, first_week: dt.date, last_week: dt.date
) -> DataFrame:
    """One nested row per ranked repository: rank, leading authors, weekly commits and open work.

    ``repositories`` is the repository dimension, ``ranks`` and ``backlog`` hold one day.
    Weeks are named by their Monday; a week without commits counts 0.
    """
    most_first = Window.partitionBy("repo_id").orderBy(F.desc("each"), "author_login")
    author = F.struct("place", F.col("author_login").alias("login"), F.col("each").alias("commits"))
    authors = (
        _commits_by_author(commits).withColumn("place", F.row_number().over(most_first)).where("place <= 5")
        .groupBy("repo_id").agg(F.sort_array(F.collect_list(author)).alias("authors"))
        .select("repo_id", F.transform("authors", lambda a: F.struct(a["login"].alias("login"), a["commits"].alias("commits"))).alias("top_authors"))
    )
    week = F.trunc(F.to_date("author_date"), "week")
    weeks = (
        commits.select(F.col("repo_full_name").alias("repo_id"), week.alias("week"), "sha")
        .where(F.col("sha").isNotNull() & F.col("week").between(first_week, last_week))
        .groupBy("repo_id", "week").agg(F.count_distinct("sha").alias("commits"))
        .groupBy("repo_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "commits"))).alias("weeks"))
    )
    open_work = backlog.groupBy(F.col("repo_full_name").alias("repo_id")).agg(
        F.sum(F.when(F.col("kind") == "issue", F.col("open_items"))).alias("issues"),
        F.sum(F.when(F.col("kind") == "pull_request", F.col("open_items"))).alias("pull_requests"),
    )
    calendar = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
    none = F.lit(0).cast("long")
    in_week = lambda day: F.struct(
        day.alias("week_start"), F.coalesce(F.try_element_at("weeks", day), none).alias("commits")
    )
    rows = ranks.join(repositories, "repo_id")
    for part in (authors, weeks, open_work):
        rows = rows.join(part, "repo_id", "left")
    return rows.select(
        "repo_id", "description", "language", "stars_count", "score_global", "repo_rank",
        F.coalesce("top_authors", F.array().cast("array<struct<login:string,commits:bigint>>")).alias("top_authors"),
        F.transform(calendar, in_week).alias("weekly_commits"),
        F.coalesce("issues", none).alias("open_issues"),
        F.coalesce("pull_requests", none).alias("open_pull_requests"),
    )


def issue_label_report(issues: DataFrame) -> DataFrame:
    """Per label: its issues, those still open, their repositories and the median hours to close.

    Issues without a label, or whose labels are no JSON array, count under a null label.
    """
    latest = _last_landed(
        _issues_only(issues), ["repo_full_name", "issue_number"], ["updated_at", "closed_at", "created_at", "labels"]
    )
    names = F.array_distinct(F.array_compact(F.from_json("labels", "array<string>")))
    return (
        latest.select(
            "repo_full_name", "closed_at", F.explode_outer(names).alias("label"),
            hour_boundaries("created_at", "closed_at").alias("hours"),
        )
        .groupBy("label")
        .agg(
            F.count("*").alias("issues"),
            F.count_if(F.col("closed_at").isNull()).alias("open_issues"),
            F.count_distinct("repo_full_name").alias("repositories"),
            F.median("hours").alias("median_hours_to_close"),
        )
    )


def _issues_only(issues: DataFrame) -> DataFrame:
    return issues.where(F.col("issue_number").isNotNull() & ~is_truthy_flag("is_pull_request"))


def _commits_by_author(commits: DataFrame) -> DataFrame:
    """Each author's number of different commits in a repository, as ``each``."""
    return (
        commits.where(F.col("sha").isNotNull() & _is_contributor("author_login"))
        .select(F.col("repo_full_name").alias("repo_id"), "author_login", "sha").distinct()
        .groupBy("repo_id", "author_login").agg(F.count("*").alias("each"))
    )


def _is_contributor(login: str) -> Column:
    return F.col(login).isNotNull() & ~F.col(login).isin(*EXCLUDED_LOGINS)


def _last_landed(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Each item's row in the last file that holds it; the greatest ``values`` if there are several."""
    last = F.max(F.struct(file_order("source_file").alias("rank"), *values)).alias("last")
    return rows.groupBy(*key).agg(last).select(*key, *[f"last.{name}" for name in values])
