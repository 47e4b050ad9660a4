"""End-to-end pipelines: API payloads to the ranking, and the daily cycle.

``json_to_ranking`` flattens landed payloads, keeps tracked repositories,
routes rows to history and daily landing files, loads those files into
bronze, then cleans, models and scores.  ``daily_refresh`` runs one day of
the warehouse cycle on top of a store caught up to the day before: load
the day's files, merge silver file by file, rebuild gold, extend the
snapshot and run the assertions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.files import HISTORY_BATCH
from repopulse.operators import flatten, history, quality, staging
from repopulse.operators.incremental import IncrementalMerge
from repopulse.plans import warehouse
from repopulse.plans.landing import routed_entities
from repopulse.plans.loads import COMMIT_KEYS, PULL_REQUEST_KEYS, BronzeLoader
from repopulse.plans.models import AS_OF
from repopulse.schemas import BRONZE_TYPES, LANDING_COLUMNS
from repopulse.session import work_dir
from repopulse.sources import csv as csvio
from repopulse.sources.csv_folder import typed
from repopulse.sources.landing import FIRST_DAILY_DAY, LANDING_FILE, LandedFiles, daily_run
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table

ENTITY_TABLES = {
    "repositories": "raw_repositories",
    "commits": "raw_commits",
    "pull_requests": "raw_pull_requests",
    "issues": "raw_issues",
}


def _bronze_typed(landed: DataFrame, table: str) -> DataFrame:
    """Landing text columns cast to the bronze types (lenient for dates)."""
    cols = [
        (typed(F.col(name), dtype) if name in landed.columns else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in BRONZE_TYPES[table].items()
    ]
    return landed.select(*cols, "source_file")


def extract_to_landing(spark: SparkSession, payloads: DataFrame, tracked: DataFrame, root: str) -> None:
    """Write landing CSV files per entity and batch from API payloads."""
    for entity, routed, columns in routed_entities(payloads, tracked):
        csvio.write_csv(routed, f"{root}/{entity}", columns, partition_by=("batch",))


def read_landing(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landing CSVs of one entity as bronze rows with their landing file name."""
    columns = [c for c in LANDING_COLUMNS[entity] if c != "snapshot_date"]
    schema = ", ".join(f"`{c}` string" for c in columns) + ", batch string"
    files = spark.read.options(**csvio.READ_OPTIONS).schema(schema).csv(f"{root}/{entity}")
    folder = F.when(F.col("batch") == HISTORY_BATCH, F.lit("raw")).otherwise(F.lit(entity))
    named = files.withColumn(
        "source_file", F.concat(folder, F.lit(f"/raw_{entity}_"), F.col("batch"), F.lit(".csv"))
    )
    return _bronze_typed(named, ENTITY_TABLES[entity])


def json_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository ranking computed from landed API payloads alone."""
    root = work_dir(spark, "json_to_ranking")
    payloads = read_table(spark, data_dir, "api_payloads")
    tracked = read_table(spark, data_dir, "tracked_repositories")
    store = TableStore(spark, f"{root}/warehouse")
    store.replace("invalid_payloads", flatten.invalid_payloads(payloads))
    extract_to_landing(spark, payloads, tracked, f"{root}/landing")
    loader = BronzeLoader(store)
    for entity, table in ENTITY_TABLES.items():
        loader.load(table, read_landing(spark, f"{root}/landing", entity), run=0)
    bronze = {table: store.read(table) for table in ENTITY_TABLES.values()}
    silver = warehouse.build_silver(store, bronze, AS_OF)
    gold = warehouse.build_gold(store, silver, AS_OF)
    return gold["scoring_repositories"]


def daily_refresh(spark: SparkSession, data_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """One day of the warehouse cycle, after catching up to the day before.

    Returns one row per step and table: step (load, merge, gold, snapshot,
    test), table_name, detail (load mode, merged files, check name) and
    row_count (rows stored, rows merged, or failures for a test).
    """
    root = work_dir(spark, "daily_refresh")
    store = TableStore(spark, f"{root}/warehouse")
    today = (day - FIRST_DAILY_DAY).days + 1
    raw = {
        t: read_table(spark, data_dir, t).withColumn("_seen_by", daily_run("source_file"))
        for t in ENTITY_TABLES.values()
    }
    seen = {t: df.where(F.col("_seen_by") <= today) for t, df in raw.items()}
    loader = BronzeLoader(store)
    merges = {
        "stg_commits": (IncrementalMerge(store, "stg_commits", COMMIT_KEYS, "author_date"),
                        "raw_commits", staging.clean_commits),
        "stg_pull_requests": (IncrementalMerge(store, "stg_pull_requests", PULL_REQUEST_KEYS, "created_at"),
                              "raw_pull_requests", staging.clean_pull_requests),
    }
    landed = {
        t: LandedFiles(spark, seen[t].drop("_seen_by"), f"{root}/landing/{t}")
        for t in ("raw_commits", "raw_pull_requests", "raw_repositories")
    }

    # Catch up to the day before: one bronze load, the silver merges of
    # every earlier file and the snapshot backfill.
    for t, df in seen.items():
        loader.load(t, df.where(F.col("_seen_by") < today).drop("_seen_by"), run=0)
    for merge, table, clean in merges.values():
        # Catch-up in one job per table: the same table as one merge per
        # earlier file, from the per-file greatest timestamps.
        required = "sha" if table == "raw_commits" else "pr_number"
        latest = landed[table].latest_per_file(required, merge.ts_col)
        earlier = [
            (name, pos, latest[name])
            for pos, (name, run) in enumerate(landed[table].file_runs())
            if run < today and name in latest
        ]
        rows = clean(landed[table].all_rows_with_file(), keep=(LANDING_FILE,))
        merge.backfill(rows, LANDING_FILE, earlier)
    earlier = [n for n, run in landed["raw_repositories"].file_runs() if run < today]
    store.replace(
        "snap_repositories",
        history.opened_versions(landed["raw_repositories"].files_rows(earlier)),
    )

    report = []
    # The day: bronze loads with each table's strategy.
    for t, df in seen.items():
        r = loader.load(t, df.drop("_seen_by"), run=today)
        report.append(("load", t, r.mode, r.row_count))
    # Silver merges of the day's files, in file order.
    for silver, (merge, table, clean) in merges.items():
        positions = {name: pos for pos, (name, _) in enumerate(landed[table].file_runs())}
        todays = [n for n, run in landed[table].file_runs() if run == today]
        merged = sum(merge.merge(clean(landed[table].file(n)), positions[n], n).accepted for n in todays)
        report.append(("merge", silver, f"{len(todays)} files", merged))
    bronze = {t: store.read(t) for t in ENTITY_TABLES.values()}
    silver = warehouse.silver_models(bronze, day)
    silver["stg_commits"] = merges["stg_commits"][0].read()
    silver["stg_pull_requests"] = merges["stg_pull_requests"][0].read()
    gold = warehouse.build_gold(store, silver, day)
    for name in warehouse.GOLD_TABLES:
        report.append(("gold", name, "rebuilt", gold[name].count()))
    # Snapshot: the day's repository files against the stored versions.
    todays = [n for n, run in landed["raw_repositories"].file_runs() if run == today]
    opened = history.opened_versions(
        landed["raw_repositories"].files_rows(todays), store.read_before("snap_repositories", today)
    )
    store.append("snap_repositories", opened, today)
    report.append(("snapshot", "snap_repositories", "versions", store.state("snap_repositories").row_count))
    steps = spark.createDataFrame(report, "step string, table_name string, detail string, row_count bigint")
    tests = quality.quality_report({**bronze, **silver, **gold}).select(
        F.lit("test").alias("step"), "table_name", F.col("check_name").alias("detail"),
        F.col("failures").alias("row_count"),
    )
    return steps.unionByName(tests)
