"""Spark session settings and the shared work folder.

The library never builds its own cluster session: callers pass one in.  The
helpers here give a tuned local session for tests and notebooks, and resolve the
folder used for checkpoints and written tables from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job in this library.  AQE re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions
# (a single SKU or distributor can carry a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


# Short local runs spend most of their time warming up the JIT; stopping at the
# first compiler tier roughly halves a cold run of the KPI suite.  That tier's
# code cache is small by default and fills up in a long session.  Long-lived
# cluster executors should keep the JVM defaults.
LOCAL_JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"

# Work folders of local sessions that name none, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "chainlens") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC clock)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", LOCAL_JAVA_OPTIONS)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own, kept for the life of its Spark
    context; a cluster session must name one, because a machine-local folder is
    not visible to other executors.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS/S3/DBFS) before running this job")
        folder = _LOCAL_FOLDERS.get(context.applicationId) or tempfile.mkdtemp(prefix="chainlens-")
        _LOCAL_FOLDERS[context.applicationId] = folder
    context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a table of the work folder and read back.

    Cuts lineage and survives lost executors, like a reliable checkpoint, and
    computes its input a single time.  The table stays until the folder's owner
    clears it, because the returned frame is lazy.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
