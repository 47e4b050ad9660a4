"""Parquet tables of one warehouse folder, with safe replace and append.

Plain Parquet has no transactions, and overwriting a path while reading it
destroys the data.  A table is a folder of versions, each a folder of runs:
``<root>/<table>/version=N/_run=K/``.

- ``replace`` writes the new state as another version and only then points
  readers at it: a failed write leaves the previous version in place.
- ``append`` writes one run folder into the current version; a redone run
  overwrites only its own folder.
- ``commit`` records every table's version, last run, row count and high-water
  mark in one small file.  A store opened with ``existing=True`` starts from the
  last record, so whatever an unfinished run wrote is never read, and the next
  write takes its place.  Superseded versions are overwritten in the same way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "_run"
VERSION_COLUMN = "version"
COMMIT_LOG = "commit_log"
COMMIT_SCHEMA = (
    "commit bigint, table_name string, version int, last_run int, row_count bigint, high_water_mark timestamp_ntz"
)
# One task reads a row group, so small ones let all cores share the files of a large run.
ROW_GROUP_BYTES = 2**24


@dataclass
class TableState:
    """What is known of a stored table without reading it."""

    version: int
    last_run: int
    row_count: int | None = None
    high_water_mark: dt.datetime | None = None


class TableStore:
    """Tables kept as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, existing: bool = False):
        """A store under ``root``; ``existing=True`` goes on from its last commit."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, TableState] = {}
        self._commits = 0
        self._reopened = existing
        if existing:
            self._open_last_commit()
        # Versions that must not be overwritten: those of the last commit and all written since.
        self._kept = {name: {state.version} for name, state in self.tables.items()}

    def _open_last_commit(self) -> None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMIT_LOG}").collect()
        except AnalysisException:  # nothing committed yet
            return
        self._commits = max((row["commit"] for row in log), default=0)
        for row in log:
            if row["commit"] == self._commits and row["table_name"]:
                self.tables[row["table_name"]] = TableState(*row[2:6])

    def commit(self) -> None:
        """Make all that was written so far what a reopened store starts from."""
        number = self._commits + 1
        rows = [
            (number, name, s.version, s.last_run, s.row_count, s.high_water_mark) for name, s in self.tables.items()
        ] or [(number, None, None, None, None, None)]
        # One file, so the record appears at once; the record before it stays in the other folder.
        # Rows spread over all cores would take the writing task a Python worker for each.
        record = self.spark.createDataFrame(self.spark.sparkContext.parallelize(rows, 1), COMMIT_SCHEMA)
        record.write.mode("overwrite").parquet(f"{self.root}/{COMMIT_LOG}/slot={number % 2}")
        self._commits = number
        self._kept = {name: {state.version} for name, state in self.tables.items()}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{VERSION_COLUMN}={version}"

    def _run_dir(self, name: str, version: int, run: int) -> str:
        return f"{self._version_dir(name, version)}/{RUN_COLUMN}={run}"

    def exists(self, name: str) -> bool:
        return name in self.tables

    def state(self, name: str) -> TableState:
        if name not in self.tables:
            raise KeyError(f"table {name!r} has not been written")
        return self.tables[name]

    def runs(self, name: str) -> DataFrame:
        """The current version's rows with the run that wrote each, in ``_run``."""
        state = self.state(name)
        rows = self.spark.read.parquet(self._version_dir(name, state.version))
        return rows.where(F.col(RUN_COLUMN) <= state.last_run)

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        return self.runs(name).drop(RUN_COLUMN)

    def read_before(self, name: str, run: int) -> DataFrame | None:
        """Rows of the current version written by runs before ``run``.

        A replayed run computes its input against this, so redoing it gives
        the same rows as the first attempt.  ``None`` when nothing is stored.
        """
        if not self.exists(name):
            return None
        return self.runs(name).where(F.col(RUN_COLUMN) < run).drop(RUN_COLUMN)

    def replace(self, name: str, df: DataFrame, run: int = 0) -> DataFrame:
        """Write ``df`` as another version of the table, then swap it in."""
        version = self._free_version(name)
        rows = self._write(df, self._version_dir(name, version), run)
        self._kept[name].add(version)
        self.tables[name] = TableState(version, run, rows)
        return self.read(name)

    def _free_version(self, name: str) -> int:
        """A version that nobody reads, emptied of superseded or unfinished runs."""
        kept = self._kept.setdefault(name, set())
        version = min(set(range(len(kept) + 1)) - kept)
        if self._reopened or self._commits:
            nothing = self.spark.createDataFrame([], f"nothing int, {RUN_COLUMN} int")
            writer = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(RUN_COLUMN).parquet(self._version_dir(name, version))
        return version

    def append(self, name: str, df: DataFrame, run: int) -> int:
        """Add ``df`` as run ``run`` of the current version (one atomic job); the number of its rows.

        Redoing a run replaces only that run's folder, so an interrupted and
        repeated run is stored once.
        """
        if not self.exists(name):
            self.replace(name, df, run)
            return self.tables[name].row_count
        state = self.tables[name]
        if run <= state.last_run:
            # A redone run: its rows are already part of the count.
            state.row_count = None
        rows = self._write(df, self._version_dir(name, state.version), run)
        state.last_run = max(run, state.last_run)
        if state.row_count is not None:
            state.row_count += rows
        return rows

    def _write(self, df: DataFrame, folder: str, run: int) -> int:
        written = Observation()
        observed = df.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(f"{folder}/{RUN_COLUMN}={run}")
        return int(written.get["rows"])

    def append_runs(self, name: str, df: DataFrame, last_run: int) -> None:
        """Add several runs up to ``last_run`` in one job: ``df`` carries the run number in its
        ``_run`` column, and each run lands in its own run folder."""
        if not self.exists(name):
            version = self._free_version(name)
            self._kept[name].add(version)
            self.tables[name] = TableState(version, last_run)
        state = self.tables[name]
        df.write.mode("append").partitionBy(RUN_COLUMN).parquet(self._version_dir(name, state.version))
        state.last_run, state.row_count = max(last_run, state.last_run), None
