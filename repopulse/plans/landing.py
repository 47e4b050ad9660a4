"""Landing jobs: flatten API payloads, select and route rows, write daily
landing files, and read landed CSV files.

Jobs that must set something aside or write files do so under a fresh
folder of the session's checkpoint root and return what they report.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.files import HISTORY_BATCH
from repopulse.operators import flatten, routing
from repopulse.schemas import COMMIT_COLUMNS, LANDING_COLUMNS, REPOSITORY_DAILY_COLUMNS
from repopulse.session import work_dir
from repopulse.sources import csv as csvio
from repopulse.sources.store import TableStore
from repopulse.sources.tables import read_table

# Columns of the landed pull-request files, aligned by lower-cased name.
PULL_REQUEST_FILE_COLUMNS = (
    "repo_full_name", "full_name", "owner_login", "repo_name", "pr_number", "title",
    "state", "user_login", "author_login", "login", "created_at", "updated_at",
    "closed_at", "merged_at", "draft", "comments", "review_comments", "labels",
    "extracted_by",
)
# How each entity's rows are routed to batches.
ROUTE_COLUMNS = {
    "repositories": None,
    "commits": "author_date",
    "pull_requests": "created_at",
    "issues": "created_at",
}


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_payloads")


def _flattened(spark: SparkSession, data_dir: str, entity: str, job: str) -> DataFrame:
    """Flatten one entity after setting the invalid payloads aside."""
    payloads = _payloads(spark, data_dir)
    store = TableStore(spark, work_dir(spark, job))
    store.replace("invalid_payloads", flatten.invalid_payloads(payloads))
    return flatten.FLATTENERS[entity](payloads)


def flatten_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened(spark, data_dir, "repositories", "flatten_repositories")


def flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened(spark, data_dir, "commits", "flatten_commits")


def flatten_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened(spark, data_dir, "pull_requests", "flatten_pull_requests")


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flattened(spark, data_dir, "issues", "flatten_issues")


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of payloads that are not one valid JSON object."""
    store = TableStore(spark, work_dir(spark, "invalid_payloads"))
    return store.replace("invalid_payloads", flatten.invalid_payloads(_payloads(spark, data_dir)))


def select_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.select_repositories(
        read_table(spark, data_dir, "raw_commits"), read_table(spark, data_dir, "tracked_repositories")
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = flatten.flatten_commits(_payloads(spark, data_dir))
    return routing.filter_date_range(commits, "author_date").select(
        "payload_id", "repo_full_name", "sha", "author_date"
    )


def split_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    prs = flatten.flatten_pull_requests(_payloads(spark, data_dir))
    return routing.split_history_daily(prs, "created_at").select(
        "payload_id", "repo_full_name", "pr_number", "created_at", "batch"
    )


def _write_batches(
    spark: SparkSession, routed: DataFrame, out_dir: str, columns, spine: DataFrame
) -> DataFrame:
    """Write one CSV output per batch, header-only for empty batches, and
    return rows per batch counted back from the written files."""
    csvio.write_csv(routed, out_dir, columns, partition_by=("batch",))
    schema = ", ".join(f"`{c}` string" for c in columns)
    written = spark.read.options(**csvio.READ_OPTIONS).schema(schema + ", batch string").csv(out_dir)
    manifest = routing.batch_counts(written, spine)
    # Batches without rows get a header-only output, written by one job as
    # a one-line text file per empty batch.
    header = ",".join(columns)
    markers = manifest.where(F.col("rows") == 0).select(F.lit(header).alias("value"), "batch")
    markers.write.mode("append").partitionBy("batch").text(out_dir)
    return manifest


def write_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """History plus one CSV output per day of flattened commits; the manifest."""
    commits = flatten.flatten_commits(_payloads(spark, data_dir))
    routed = routing.split_history_daily(commits, "author_date")
    out_dir = f"{work_dir(spark, 'write_daily')}/commits"
    return _write_batches(spark, routed, out_dir, COMMIT_COLUMNS, routing.batch_spine(spark))


def routed_entities(payloads: DataFrame, tracked: DataFrame) -> Iterator[tuple[str, DataFrame, list[str]]]:
    """Each entity's flattened rows of tracked repositories with their ``batch``, and its landing columns."""
    for entity, flattener in flatten.FLATTENERS.items():
        rows = flattener(payloads)
        repo_col = "full_name" if entity == "repositories" else "repo_full_name"
        rows = routing.select_repositories(rows, tracked, column=repo_col)
        route = ROUTE_COLUMNS[entity]
        routed = routing.split_history_daily(rows, route) if route else rows.withColumn("batch", F.lit(HISTORY_BATCH))
        yield entity, routed, [c for c in LANDING_COLUMNS[entity] if c in rows.columns]


def extract_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files per entity and batch from tracked repositories' payloads."""
    payloads = _payloads(spark, data_dir)
    tracked = read_table(spark, data_dir, "tracked_repositories")
    root = work_dir(spark, "extract_landing")
    TableStore(spark, root).replace("invalid_payloads", flatten.invalid_payloads(payloads))
    spine = routing.batch_spine(spark)
    parts = []
    for entity, routed, columns in routed_entities(payloads, tracked):
        manifest = _write_batches(spark, routed, f"{root}/{entity}", columns, spine)
        parts.append(manifest.select(F.lit(entity).alias("entity"), "batch", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated repository snapshots from raw responses, also written as one landing CSV per day."""
    payloads = _payloads(spark, data_dir)
    root = work_dir(spark, "payload_daily_snapshots")
    store = TableStore(spark, root)
    store.replace("invalid_payloads", flatten.invalid_payloads(payloads))
    snapshots = store.replace("snapshots", flatten.daily_repository_snapshots(payloads))
    batches = snapshots.withColumn("batch", F.col("snapshot_date"))
    csvio.write_csv(batches, f"{root}/repositories", REPOSITORY_DAILY_COLUMNS, partition_by=("batch",))
    return snapshots


def daily_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = {
        "repositories": read_table(spark, data_dir, "raw_repositories"),
        "commits": read_table(spark, data_dir, "raw_commits"),
        "pull_requests": read_table(spark, data_dir, "raw_pull_requests"),
        "issues": read_table(spark, data_dir, "raw_issues"),
    }
    return routing.landed_manifest(raw, routing.batch_spine(spark))


def _landed_records(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    files = read_table(spark, data_dir, "landing_files")
    return csvio.parse_csv_text(files.where(csvio.matches_glob("path", pattern)))


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed commit CSV as one typed table, columns aligned by name."""
    r = _landed_records(spark, data_dir, "raw_commits_*.csv")
    return r.select(
        "path",
        csvio.field("repo_full_name").alias("repo_full_name"),
        csvio.field("sha").alias("sha"),
        csvio.field("author_login").alias("author_login"),
        csvio.landing_timestamp(csvio.field("author_date")).alias("author_date"),
        csvio.field("committer_login").alias("committer_login"),
        csvio.landing_timestamp(csvio.field("committer_date")).alias("committer_date"),
        csvio.field("message").alias("message"),
    )


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pull-request CSVs aligned by lower-cased column name."""
    r = _landed_records(spark, data_dir, "raw_pull_requests_*.csv")
    return r.select("path", *[csvio.field(c).alias(c) for c in PULL_REQUEST_FILE_COLUMNS])


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pull requests with the user and repository columns each file has."""
    r = _landed_records(spark, data_dir, "raw_pull_requests_*.csv")
    return r.select(
        "path",
        csvio.field("pr_number").try_cast("bigint").alias("pr_number"),
        csvio.first_present("user_login", "author_login", "login").alias("user_login"),
        csvio.first_present("repo_full_name", "full_name", ("owner_login", "repo_name")).alias(
            "repo_full_name"
        ),
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every commit as landing CSV and read it back with the same layout."""
    commits = read_table(spark, data_dir, "raw_commits")
    out_dir = f"{work_dir(spark, 'csv_round_trip')}/commits"
    csvio.write_csv(commits, out_dir, COMMIT_COLUMNS)
    schema = ", ".join(
        f"`{c}` {'timestamp_ntz' if c.endswith('_date') else 'string'}" for c in COMMIT_COLUMNS
    )
    return csvio.read_csv_files(spark, out_dir, schema=schema)
