"""The daily activity fact kept current run by run, and what each run changed in it.

Commits land late and pull requests close later, so a load changes days long past.  An item
(a commit or a pull request) counts by its last landed row.  Whenever that row changes, the
run stores the old row with a minus and the new one with a plus, so the fact of a day is a
sum over the day's stored rows.  A run reads its own landing files, looks up their items,
sums the days that they touch and appends the facts that came out different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import file_order
from repopulse.operators.loading import likely_matches
from repopulse.operators.staging import MISSING_AUTHOR, pull_request_close_hours
from repopulse.sources.store import RUN_COLUMN, TableStore

ITEMS, CHANGES = "activity_items", "fact_repo_activity_changes"
ITEM = ("repo_id", "kind", "id")
COUNTED = ("activity_date", "committer", "is_merged", "close_hours")
DAY = ("repo_id", "activity_date")
MEASURES = ("commits_count", "unique_committers", "prs_opened", "prs_merged", "avg_pr_close_hours")


def landed_items(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """What each commit and pull request counts for, by its row in the last of the given files.

    Rows without a sha or number are ignored.  Of several rows in that file the greatest
    counts: by author date and login, or by the times of update, close, merge and creation.
    """
    last = lambda *columns: F.max(F.struct(file_order("source_file").alias("rank"), *columns)).alias("row")
    by_sha = (
        commits.where("sha IS NOT NULL")
        .groupBy(F.col("repo_full_name").alias("repo_id"), F.lit("commit").alias("kind"), F.col("sha").alias("id"))
        .agg(last("author_date", "author_login"))
        .select(
            *ITEM, F.to_date("row.author_date").alias("activity_date"),
            F.coalesce("row.author_login", F.lit(MISSING_AUTHOR)).alias("committer"),
            F.lit(False).alias("is_merged"), F.lit(None).cast("long").alias("close_hours"),
        )
    )
    hours = pull_request_close_hours(F.col("row.created_at"), F.col("row.merged_at"), F.col("row.closed_at"))
    by_number = (
        pull_requests.where("pr_number IS NOT NULL")
        .groupBy(
            F.col("repo_full_name").alias("repo_id"), F.lit("pull_request").alias("kind"),
            F.col("pr_number").cast("string").alias("id"),
        )
        .agg(last("updated_at", "closed_at", "merged_at", "created_at"))
        .select(
            *ITEM, F.to_date("row.created_at").alias("activity_date"), F.lit(None).cast("string").alias("committer"),
            F.col("row.merged_at").isNotNull().alias("is_merged"), hours.alias("close_hours"),
        )
    )
    return by_sha.unionByName(by_number)


def apply_run(store: TableStore, landed: DataFrame, run: int) -> None:
    """Take in the items of a run's new files and append the facts that changed.

    Files must arrive in landing order.  A run that is done again gives the same rows.
    """
    store.append(ITEMS, _replacements(store, landed, run), run)
    store.append(CHANGES, _changed_facts(store.runs(ITEMS), run), run)


def _replacements(store: TableStore, landed: DataFrame, run: int) -> DataFrame:
    """Items that count otherwise than before: the row that no longer counts (-1) and the new one (+1)."""
    new = landed.select(*ITEM, F.struct(*COUNTED).alias("new"))
    row = lambda name, sign: F.struct(*[F.col(f"{name}.{c}").alias(c) for c in COUNTED], F.lit(sign).alias("sign"))
    if not store.exists(ITEMS):
        return new.select(*ITEM, F.inline(F.array(row("new", 1))))
    stored = store.runs(ITEMS).where((F.col(RUN_COLUMN) < run) & (F.col("sign") > 0))
    same_item = lambda left, right: [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in ITEM]
    old = likely_matches(stored, new, ITEM).groupBy(*ITEM).agg(F.max_by(F.struct(*COUNTED), RUN_COLUMN).alias("old"))
    changed = new.alias("landed").join(old.alias("before"), same_item("landed", "before"), "left").where(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    rows = F.when(F.col("old").isNull(), F.array(row("new", 1))).otherwise(F.array(row("old", -1), row("new", 1)))
    return changed.select(*[F.col(f"landed.{c}") for c in ITEM], F.inline(rows))


def _changed_facts(items: DataFrame, run: int) -> DataFrame:
    """The facts of the days that ``run`` touched, where they differ from those before it."""
    dated = items.where("activity_date IS NOT NULL")
    touched = dated.where(F.col(RUN_COLUMN) == run)
    before = F.when(F.col(RUN_COLUMN) < run, F.col("sign")).otherwise(0)
    sums = {}
    for when, sign in (("old", before), ("new", F.col("sign"))):
        sums[f"{when}_items"] = F.sum(sign)
        sums[f"{when}_merged"] = F.sum(F.when(F.col("is_merged"), sign).otherwise(0))
        sums[f"{when}_hours"] = F.sum(F.coalesce(F.col("close_hours") * sign, F.lit(0)))
        sums[f"{when}_closed"] = F.sum(F.when(F.col("close_hours").isNotNull(), sign).otherwise(0))
    by_committer = (
        likely_matches(dated, touched, DAY)  # other days come out the same as before
        .groupBy(*DAY, "kind", "committer").agg(*[total.alias(name) for name, total in sums.items()])
    )
    is_commit = F.col("kind") == "commit"
    facts = by_committer.groupBy(*DAY).agg(
        *[
            F.struct(
                F.sum(F.when(is_commit, F.col(f"{when}_items")).otherwise(0)).alias("commits_count"),
                F.count_if(is_commit & (F.col(f"{when}_items") > 0)).alias("unique_committers"),
                F.sum(F.when(is_commit, 0).otherwise(F.col(f"{when}_items"))).alias("prs_opened"),
                F.sum(f"{when}_merged").alias("prs_merged"),
                F.try_divide(F.sum(f"{when}_hours"), F.sum(f"{when}_closed")).alias("avg_pr_close_hours"),
            ).alias(when)
            for when in ("old", "new")
        ]
    )
    return facts.where(~F.col("old").eqNullSafe(F.col("new"))).select(*DAY, *[f"new.{m}" for m in MEASURES])


def changes(store: TableStore) -> DataFrame:
    """One row per run and day that the run added, changed or removed; a removed day has zero counts."""
    return store.runs(CHANGES).select(F.col(RUN_COLUMN).cast("int").alias("run"), *DAY, *MEASURES)


def current_fact(store: TableStore) -> DataFrame:
    """The fact as the last run left it."""
    last = F.max_by(F.struct(*MEASURES), RUN_COLUMN).alias("last")
    facts = store.runs(CHANGES).groupBy(*DAY).agg(last).select(*DAY, "last.*")
    return facts.where("commits_count + prs_opened > 0")
