"""Session-level helpers: where jobs keep tables, checkpoints and stream state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write checkpoints and run outputs to.

    This is ``spark.checkpoint.dir`` when the session names one (on a cluster
    it must: an HDFS or object-store folder every executor can reach), else a
    checkpoint folder the application already set on the SparkContext.  Only
    a local-mode session with neither gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder shared by all executors; "
            "jobs keep checkpoints, stream state and output tables there."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)


def table_name(job: str) -> str:
    """A catalog table name unique to one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects that name a key twice parse, the last value counting.

    Brokers deliver such messages and most JSON readers accept them; by
    default Spark calls the whole message malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
