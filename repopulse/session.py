"""Where jobs keep the tables and checkpoints they write.

Jobs that keep state (bronze loads, incremental merges, streams) write it
under the session's checkpoint folder (``spark.checkpoint.dir``), the
shared folder a cluster names for reliable checkpoints.  When the session
names none, one is set under the SQL warehouse folder, which is shared
storage as well; a machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_repopulse_checkpoints")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/repopulse/{job}-{uuid.uuid4().hex[:12]}"
