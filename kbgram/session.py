"""Session settings and shared-storage helpers.

Every job runs on whatever ``SparkSession`` the caller passes.  The settings
in :data:`RECOMMENDED_CONF` are the ones the jobs are tuned for: adaptive
query execution re-plans joins from measured shuffle sizes (a side becomes a
broadcast only when its measured size is under the threshold) and splits
skewed join partitions; timestamps are read and written in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "kbgram") -> SparkSession:
    """A single-machine session with the recommended settings (tests, laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and run folders live there so that every executor can read
    them after a failure.  When the setting is absent and the session runs in
    local mode, a fresh local folder is created and registered; on a cluster
    a missing setting is an error, because a machine-local folder would not
    be visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kbgram jobs")
    folder = tempfile.mkdtemp(prefix="kbgram-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kbgram-runs/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table to a fresh run folder and read back from there."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partitions_written_at_once(spark: SparkSession, most: int):
    """Lets each task write up to ``most`` partitions of a table side by side.  Otherwise it sorts
    all its rows by partition first, in memory that grows with them."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to mark a finished stage)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (sorted)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())


def bounded_broadcast(df: DataFrame, max_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if the planner's estimate of its size, from the files it reads,
    is at most ``max_bytes``.  Otherwise the planner is left to choose, as it measures sizes at run time."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if estimate <= max_bytes else df


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python I/O."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else str(line)
    finally:
        stream.close()
