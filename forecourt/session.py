"""Session settings and the shared working folder.

Jobs that write tables (staging, marts, quarantines, report outputs) put them
under one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it must be on storage every executor can reach.  Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job in this package relies on: exact decimal arithmetic that
# fails loudly on overflow, UTC calendar dates, and adaptive query execution
# so shuffle sizes and skewed partitions are re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "forecourt", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    work_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads the session's checkpoint folder.  When none is set and the session
    runs in local mode, a fresh temporary folder is created and registered;
    a cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    folder = tempfile.mkdtemp(prefix="forecourt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark).rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def default_warehouse(spark: SparkSession) -> str:
    """Root of the published tables unless a job is given its own folder."""
    explicit = spark.conf.get("spark.forecourt.warehouse", None)
    if explicit:
        return explicit
    return f"{work_root(spark).rstrip('/')}/warehouse"


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
