"""Session settings and working folders shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    # Every wall-clock computation is written against UTC and converts to the
    # plant's zone explicitly; a different session zone would shift results.
    "spark.sql.session.timeZone": "UTC",
    # Devices sometimes repeat a key; JSON semantics (and the labelling rules)
    # take the last value rather than rejecting the whole message.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach
    (HDFS, S3, ...).  Only a local-mode session without the setting gets a
    fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="plantstream-")
    sc.setCheckpointDir(root)  # later calls find it there: the setting itself can't change at run time
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


# Spark otherwise keeps what a finished step has shuffled until the driver collects garbage, which can take half an hour.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet and have Spark free the disk that its shuffles took."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder, for steps that read it several times."""
    path = job_dir(df.sparkSession, job)
    write_step(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, table: str) -> str:
    """Path of a parquet table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")
