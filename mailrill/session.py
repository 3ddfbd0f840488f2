"""Session settings the jobs rely on, and the shared folder they write to.

Every job calls :func:`configure` first. It pins the session time zone to UTC
(all event times are UTC instants and every "day" in a report is a UTC day),
lets the JSON parser keep the last value of a repeated key, as JavaScript's
``JSON.parse`` does, and hands rows to Python in batches of a few megabytes, so
that a batch of long texts takes no more memory than one of short texts.

Jobs that write outputs (next snapshots, appended log rows, quarantine tables)
write under :func:`work_root`, which is the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; returns the same session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder, which is then also registered as the
    session's checkpoint folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="mailrill-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


_run_dirs: list[str] = []


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    path = f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    _run_dirs.append(path)
    return path


def delete_run_dirs(spark: SparkSession) -> int:
    """Deletes the run folders that this process made so far, and returns their number.

    Call it when the results of all jobs are stored elsewhere or no longer
    needed: DataFrames that the jobs returned read from these folders.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    deleted = 0
    while _run_dirs:
        path = hadoop.Path(_run_dirs.pop())
        deleted += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return deleted


def local_session(app: str = "mailrill", cores: int | None = None) -> SparkSession:
    """A local session for command-line use and tests, with the UI off."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores or os.cpu_count() or 8))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
