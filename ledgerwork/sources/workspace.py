"""Where jobs write their own outputs.

Jobs that must write (exports, staged files, versioned tables, stream state)
write under the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only when the setting is absent and Spark
runs in local mode does the library pick a private temporary folder (and
registers it as the checkpoint folder); on a cluster an unset setting is an
error, because a machine-local folder would lose data with its executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "ledgerwork"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwork-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/{_SUBDIR}/_rdd")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's durable output (reruns find it again)."""
    return "/".join([workspace_root(spark), _SUBDIR, *parts])


def source_tag(source: str) -> str:
    """A short name for a source folder or table, the same in every run."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_root(spark: SparkSession, table: str, source: str) -> str:
    """The lasting folder of the versions of ``table`` made from ``source``."""
    return job_path(spark, "tables", table, source_tag(source))


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return job_path(spark, *parts, f"{stamp}-{uuid.uuid4().hex[:12]}")
