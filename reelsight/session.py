"""Session helpers: where jobs write their tables, and a session for local runs.

Jobs that write tables (campaign stages, typed loads, merged state, stream
checkpoints, fitted models) put them under the folder the session names in
``spark.checkpoint.dir``: on a cluster that is shared storage every executor
and a restarted driver can reach. The setting is read, never overridden.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application folder; jobs that must
            # survive a restart use its stable parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not re.fullmatch(r"local(\[[^,]*(,\s*\d+)?\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # A local session has one machine: a folder beside its warehouse will do.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def detach(df: DataFrame) -> DataFrame:
    """The rows of ``df`` checkpointed, so they no longer depend on the files read.

    Jobs that replace their output tables on every run return detached
    results: a later run overwriting the tables cannot pull files from under
    a result an earlier run returned.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep job outputs apart."""
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job over one data folder, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/reelsight/{job}/{dataset_tag(data_dir)}"


def local_session(app: str = "reelsight", cores: str = "*", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC, no UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Checkpoint files go once no DataFrame refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
