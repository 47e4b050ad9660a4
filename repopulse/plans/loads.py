"""Bronze loading and silver merge jobs, replayed over landed files.

The daily ingest job (``BronzeLoader``) loads the files it sees into the
four bronze tables with each table's strategy and reports mode and row
count.  The silver merges (``IncrementalMerge``) run once per landing file
in file order.  Each replay job takes the landing tables of a data folder,
works in a fresh folder of the session's checkpoint root and returns the
final table or its report.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import file_folder
from repopulse.operators import history, loading, marts, staging
from repopulse.operators.incremental import IncrementalMerge
from repopulse.schemas import BRONZE_KEYS, BRONZE_STRATEGIES
from repopulse.session import work_dir
from repopulse.sources.landing import LandedFiles, daily_run
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table

BRONZE_TABLES = ("raw_repositories", "raw_commits", "raw_pull_requests", "raw_issues")
DAILY_RUNS = 42
COMMIT_KEYS = ("commit_sha",)
PULL_REQUEST_KEYS = ("repo_full_name", "pr_number")


@dataclass
class LoadReport:
    run: int
    table_name: str
    mode: str
    row_count: int


class BronzeLoader:
    """The daily ingest job over a table store.

    A table that is missing (or any table, with ``full_refresh``) is built
    from every row seen (CREATE / FULL); otherwise ``replace`` rebuilds it
    (REPLACE), ``append_new`` adds rows with new or NULL-part keys (APPEND)
    and ``upsert`` replaces rows by key (UPSERT).  A table with no landed
    rows is skipped and keeps its stored data (SKIP).  Row counts come with
    the writes, so a run costs one job per table.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def load(
        self,
        name: str,
        seen: DataFrame | None,
        run: int,
        full_refresh: bool = False,
        candidates: DataFrame | None = None,
    ) -> LoadReport:
        """Load the rows ``seen`` by this run into table ``name``.

        ``candidates`` may narrow what an APPEND compares with the stored
        keys: the rows of files first seen by this run plus the rows whose
        key has a NULL part.  Any other seen row was compared in an earlier
        run, after which its key was stored, so it can never be added; the
        result is the same and each run joins only its new files.
        """
        store = self.store
        if seen is None:
            return LoadReport(run, name, "SKIP", store.state(name).row_count if store.exists(name) else 0)
        strategy = BRONZE_STRATEGIES[name]
        if full_refresh or not store.exists(name):
            mode = "FULL" if full_refresh else "CREATE"
            store.replace(name, seen, run)
        elif strategy == "replace":
            mode = "REPLACE"
            store.replace(name, seen, run)
        elif strategy == "append_new":
            mode = "APPEND"
            incoming = seen if candidates is None else candidates
            added = loading.new_rows(store.read(name), incoming, BRONZE_KEYS[name])
            store.append(name, added, run)
        elif strategy == "upsert":
            mode = "UPSERT"
            merged = loading.upsert(store.read(name), seen, BRONZE_KEYS[name])
            store.replace(name, merged, run)
        else:
            raise ValueError(f"unknown strategy {strategy!r}")
        return LoadReport(run, name, mode, store.state(name).row_count)


class Landing:
    """Landed rows of the bronze tables, by the daily run that first sees their file.

    The files of each run are listed once, so a run's filter names its files and
    reaches the Parquet scan.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)
        self._files: dict[str, dict[int, list[str]]] = {name: {} for name in self.tables}
        listed = None
        for name, df in self.tables.items():
            files = df.select(F.lit(name).alias("name"), "source_file").distinct()
            listed = files if listed is None else listed.unionByName(files)
        for row in listed.withColumn("run", daily_run("source_file")).collect():
            self._files[row["name"]].setdefault(row["run"], []).append(row["source_file"])

    def files(self, name: str, runs: range) -> list[str]:
        """Files first seen by any of ``runs``."""
        return [file for run in runs for file in self._files[name].get(run, ())]

    def seen(self, name: str, run: int) -> DataFrame | None:
        """All rows that run ``run`` sees, or ``None`` when it sees no file."""
        files = self.files(name, range(run + 1))
        return self.tables[name].where(F.col("source_file").isin(files)) if files else None

    def candidates(self, name: str, run: int) -> DataFrame:
        """The rows seen by ``run`` that an APPEND may still add: those of new files, and
        those whose key has a NULL part."""
        null_key = F.lit(False)
        for key in BRONZE_KEYS[name]:
            null_key = null_key | F.col(key).isNull()
        new, old = self.files(name, range(run, run + 1)), self.files(name, range(run))
        return self.tables[name].where(
            F.col("source_file").isin(new) | (F.col("source_file").isin(old) & null_key)
        )


def landing_of(spark: SparkSession, data_dir: str, tables=BRONZE_TABLES) -> Landing:
    return Landing({name: read_table(spark, data_dir, name) for name in tables})


def load_table(store: TableStore, landing: Landing, run: int, name: str) -> LoadReport:
    """Load one table from the files that a daily run sees."""
    seen = landing.seen(name, run)
    candidates = landing.candidates(name, run) if seen is not None and run > 0 else None
    return BronzeLoader(store).load(name, seen, run, candidates=candidates)


def load_run(store: TableStore, landing: Landing, run: int) -> list[LoadReport]:
    """One daily run: load every table from the files seen so far, side by side."""
    with ThreadPoolExecutor(len(landing.tables)) as jobs:
        return list(jobs.map(lambda name: load_table(store, landing, run, name), landing.tables))


def _report_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    rows = [(r.run, r.table_name, r.mode, r.row_count) for r in reports]
    return spark.createDataFrame(rows, "run int, table_name string, mode string, row_count bigint")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily ingest job over runs 0..41 and report every load."""
    root = work_dir(spark, "load_bronze")
    store, landing = TableStore(spark, root), landing_of(spark, data_dir)
    return _report_frame(spark, [report for run in range(DAILY_RUNS) for report in load_run(store, landing, run)])


def load_bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every bronze table from all landed files."""
    root = work_dir(spark, "load_bronze_full_refresh")
    loader = BronzeLoader(TableStore(spark, root))
    reports = [
        loader.load(name, read_table(spark, data_dir, name), 0, full_refresh=True) for name in BRONZE_TABLES
    ]
    return _report_frame(spark, reports).select("table_name", "mode", "row_count")


def resume_loads(store: TableStore, landing: Landing) -> None:
    """All daily runs after the last committed one, each committed when its loads are done."""
    done = [state.last_run for state in store.tables.values()]
    for run in range(max(done, default=-1) + 1, DAILY_RUNS):
        load_run(store, landing, run)
        store.commit()


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze repository table from every landed snapshot row."""
    store = TableStore(spark, work_dir(spark, "load_replace"))
    return store.replace("raw_repositories", read_table(spark, data_dir, "raw_repositories"))


def load_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping commit slices: the stored one, then the new keys of
    the incoming one appended without touching stored rows."""
    raw = read_table(spark, data_dir, "raw_commits")
    batch = F.substring_index(F.regexp_replace(F.col("source_file"), r"\.csv$", ""), "_", -1)
    stored = raw.where((batch == "history") | (batch <= "2026-01-20"))
    incoming = raw.where((batch != "history") & (batch >= "2026-01-15"))
    store = TableStore(spark, work_dir(spark, "load_append_new"))
    store.replace("raw_commits", stored, run=0)
    store.append("raw_commits", loading.new_rows(store.read("raw_commits"), incoming, ("sha",)), run=1)
    return store.read("raw_commits")


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-folder pull requests upserted with the incremental folder's rows."""
    raw = read_table(spark, data_dir, "raw_pull_requests")
    folder = file_folder("source_file")
    store = TableStore(spark, work_dir(spark, "load_upsert"))
    store.replace("raw_pull_requests", raw.where(folder == "pull_requests"))
    merged = loading.upsert(
        store.read("raw_pull_requests"), raw.where(folder == "incremental"), BRONZE_KEYS["raw_pull_requests"]
    )
    return store.replace("raw_pull_requests", merged)


def _merge_files(
    spark: SparkSession, data_dir: str, table: str, clean, keys, ts_col, job: str
) -> IncrementalMerge:
    root = work_dir(spark, job)
    files = LandedFiles(spark, read_table(spark, data_dir, table), f"{root}/landing")
    merge = IncrementalMerge(TableStore(spark, f"{root}/silver"), job, tuple(keys), ts_col)
    # Silver rows need the table's number or sha; a file's greatest
    # timestamp over those rows tells whether it can pass the mark.
    required = "sha" if table == "raw_commits" else "pr_number"
    latest = files.latest_per_file(required, ts_col) if ts_col else {}
    for run, name in enumerate(files.files()):
        merge.merge(clean(files.file(name)), run, name, latest.get(name), summarized=bool(ts_col))
    return merge


def incremental_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver commits after file-by-file merges with the strict high-water mark."""
    return _merge_files(
        spark, data_dir, "raw_commits", staging.clean_commits, COMMIT_KEYS, "author_date",
        "incremental_commits",
    ).read()


def incremental_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver pull requests after file-by-file merges with the high-water mark."""
    return _merge_files(
        spark, data_dir, "raw_pull_requests", staging.clean_pull_requests, PULL_REQUEST_KEYS,
        "created_at", "incremental_pull_requests",
    ).read()


def merge_pull_requests_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver pull requests merged file by file without a mark: each pull
    request ends in its last landed state."""
    return _merge_files(
        spark, data_dir, "raw_pull_requests", staging.clean_pull_requests, PULL_REQUEST_KEYS,
        None, "merge_pull_requests_latest",
    ).read()


def high_water_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed commits the strict high-water merge drops, with the mark."""
    merge = _merge_files(
        spark, data_dir, "raw_commits", staging.clean_commits, COMMIT_KEYS, "author_date",
        "high_water_rejects",
    )
    marks = spark.createDataFrame(
        [(e.source, e.mark) for e in merge.log if not e.first],
        "source_file string, high_water_mark timestamp_ntz",
    )
    commits = read_table(spark, data_dir, "raw_commits").where(F.col("sha").isNotNull())
    later = commits.join(marks, "source_file")
    rejected = later.where(
        F.col("author_date").isNull()
        | F.col("high_water_mark").isNull()
        | (F.col("author_date") <= F.col("high_water_mark"))
    )
    return rejected.select(
        F.col("sha").alias("commit_sha"), "source_file", "author_date", "high_water_mark"
    )


def fact_repo_activity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact over the incrementally merged silver tables."""
    commits = incremental_commits(spark, data_dir)
    prs = incremental_pull_requests(spark, data_dir)
    return marts.fact_repo_activity(commits, prs)


def snapshot_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 repository history from every landed snapshot file, processed
    in file order in one pass, written as the snapshot table."""
    store = TableStore(spark, work_dir(spark, "snapshot_repositories"))
    versions = history.backfill_versions(read_table(spark, data_dir, "raw_repositories"))
    return store.replace("snap_repositories", versions)
