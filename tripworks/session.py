"""Session settings and shared storage locations.

Every job calls :func:`configure` first.  Trip times are wall-clock values
without a zone (``TIMESTAMP_NTZ``); minute and month arithmetic in Spark still
consults the session zone, so it is pinned to UTC to keep results independent
of where the job runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",  # hashes in hex take half the space
    "parquet.compression.codec.zstd.level": "1",  # a few percent larger than level 3, and written faster
    "spark.sql.codegen.hugeMethodLimit": "8000",  # bytes; the JVM only interprets longer methods, so Spark had better split them
    "spark.sql.maxConcurrentOutputFileWriters": "100",  # rows are written by month or file without being sorted first
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every trip job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "tripworks", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master and let ``spark.checkpoint.dir``
    come from the cluster configuration.
    """
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and job state.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  When that is
    unset, a local session gets a fresh temporary folder and a cluster session
    falls back to the SQL warehouse folder, which clusters keep on shared
    storage.  The chosen folder also becomes the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if _is_local(spark):
            root = tempfile.mkdtemp(prefix="tripworks-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tripworks"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path no other run uses, under :func:`storage_root`.

    Jobs write their stored tables below it, so reruns never overwrite or
    delete each other's output.  The folder comes into being with the first
    write, on whatever file system the root names.
    """
    return f"{storage_root(spark)}/tripworks/{label}-{uuid.uuid4().hex[:12]}"
