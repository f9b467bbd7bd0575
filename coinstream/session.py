"""Session helpers: a local session for command-line runs and tests, and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh folder of its
own; on a cluster a missing setting is an error, because a machine-local folder is not shared.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "coinstream") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, ANSI, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("COINSTREAM_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for a local session."""
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(for example an object-store or HDFS path) before running coinstream jobs"
        )
    folder = tempfile.mkdtemp(prefix="coinstream-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, for tables, checkpoints and quarantine output."""
    return "/".join([ensure_checkpoint_dir(spark), "coinstream", *parts])


_run = uuid4().hex


def scratch_table(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared work folder and return the written table.

    Later steps read the files instead of recomputing the plan, also after the loss of an executor,
    and Spark knows their size when it picks a join. The table is removed at the end of the
    :func:`scratch_scope` around the call, or else when the Python process ends.
    """
    spark = df.sparkSession
    folder = work_path(spark, "scratch", _run)
    if folder not in _scratch_folders:
        _scratch_folders.add(folder)
        atexit.register(_remove, spark, folder)
    path = f"{folder}/{uuid4().hex}"
    df.write.parquet(path)
    if _scopes:
        _scopes[-1].append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


_scratch_folders: set[str] = set()
_scopes: list[list[tuple[SparkSession, str]]] = []


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch tables that are written inside the block at its end, for jobs that run without end."""
    _scopes.append([])
    try:
        yield
    finally:
        for spark, path in _scopes.pop():
            _remove(spark, path)


def _remove(spark: SparkSession, folder: str) -> None:
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)
    except (Py4JError, AttributeError, OSError):
        pass  # the JVM ended first; the folder's name keeps it apart from later runs


def input_tag(root: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never collide."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
