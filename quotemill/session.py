"""Session and scratch-folder helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Writes that the driver has running at the same time.
WRITES_AT_ONCE = 8


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "quotemill") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir`` or the folder given to ``setCheckpointDir``.
    There is no default: executors could not see each other's local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared root if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return sc.getCheckpointDir()


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the folder's file system without a Spark job."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    hpath, fs = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def at_once(write: Callable, targets: Iterable) -> list:
    """The results of ``write`` for every target, in their order, with several under way at any time.

    Spark shares the executors among the jobs, so short writes don't wait for each other's overhead.
    """
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return list(pool.map(write, targets))
