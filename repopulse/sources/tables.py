"""Reading the landing tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Scans are plain ``spark.read.parquet`` so filters and projections reach the
file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.schemas import ddl

LANDING_TABLES = (
    "raw_repositories",
    "raw_commits",
    "raw_pull_requests",
    "raw_issues",
    "raw_pull_request_updates",
    "api_payloads",
    "tracked_repositories",
    "landing_files",
)


# Declared schemas: reading with them skips schema inference from file
# footers, which otherwise costs a pass over the files on every read.
LANDING_SCHEMAS = {
    "raw_repositories": ddl("raw_repositories"),
    "raw_commits": ddl("raw_commits"),
    "raw_pull_requests": ddl("raw_pull_requests"),
    "raw_issues": ddl("raw_issues"),
    "raw_pull_request_updates": ddl("raw_pull_requests"),
    "api_payloads": (
        "payload_id bigint, endpoint string, repo_full_name string, "
        "fetched_at timestamp_ntz, payload string"
    ),
    "tracked_repositories": "full_name string, tracked_since date",
    "landing_files": "path string, content string, modified_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder (with its declared schema when known)."""
    reader = spark.read
    if name in LANDING_SCHEMAS:
        reader = reader.schema(LANDING_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
