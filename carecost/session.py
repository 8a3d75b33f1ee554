"""Session helpers: a tuned local session for development, and the shared folders jobs use.

On a cluster the session is built by the platform. Jobs only read two settings from it:
``spark.checkpoint.dir`` (a shared folder for lineage cuts and streaming progress) and
``spark.sql.warehouse.dir`` (where versioned tables are written).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("carecost")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh private folder, because on a cluster a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if _is_local(spark):
        folder = tempfile.mkdtemp(prefix="carecost-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stored(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    A later step then starts from files that outlive a lost executor, reads only the columns
    it needs, and Spark knows their size when it chooses a join. ``reader`` is the session to
    read with, by default that of ``df``.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs store (``spark.sql.warehouse.dir``).

    Its default lies in the driver's working directory, which other machines don't see, so a
    cluster session has to name one.
    """
    if not _is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("set spark.sql.warehouse.dir to a folder shared by the cluster")
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
