"""Session-level helpers: shared scratch space and the default session.

Intermediate tables, stream checkpoints and job outputs that a query needs
to persist go below ``spark.checkpoint.dir``: on a cluster that setting names
a shared, fault-tolerant folder, so executors that are lost and replaced can
still read what was written.  The library never falls back to a local
temporary folder; callers that run without a cluster (tests, notebooks) set
the option themselves.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or raise if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder so that "
            "intermediate tables survive the loss of an executor"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/courtside/{label}-{uuid.uuid4().hex[:12]}"


def input_version(table: DataFrame) -> str:
    """A name for the files behind a table: another one as soon as a file is added, replaced or gone."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    # The order of the files doesn't matter; a decimal sum of 64-bit hashes can't overflow.
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("total")).first()["total"]
    return hashlib.sha256(str(total).encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, name: str, data_dir: str, version: str | None = None) -> str:
    """The folder of a job over one data folder: the same in every run and session.

    Runs of the job find there what earlier ones wrote, to replace it or to go on
    from it.  A job that goes on gives the ``version`` of its input, so that it starts anew
    when the input was replaced.  Two runs over the same data must not overlap.
    """
    # Spark adds a folder per session to the configured one; that part is left out.
    root = spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_root(spark).rsplit("/", 1)[0]
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "-".join([f"{root.rstrip('/')}/courtside/{name}-{source}", *([version] if version else [])])


def build_session(app_name: str = "courtside", master: str | None = None) -> SparkSession:
    """Session with the settings the operators assume (UTC, AQE, no UI).

    Only settings that change results or plan quality are pinned; resource
    sizes are left to the cluster's own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
