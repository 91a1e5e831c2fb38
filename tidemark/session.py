"""Session and storage helpers.

Jobs that write (stores, snapshots, pairs files, stream checkpoints) put their
files under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs need a UTC session time zone: stored times are UTC instants and
    windows start at UTC midnight.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(_LOCAL_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day windows and stamps depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's files.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset, a local session gets a new temporary folder, which is then also
    used as the checkpoint dir; a cluster session without it is an error, since a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    rid = run_id or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/{purpose}/{rid}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it expects it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is something at ``path``; also false where no file system knows its scheme."""
    try:
        files, location = file_system(spark, path)
        return files.exists(location)
    except Py4JJavaError as error:
        if "UnsupportedFileSystem" in error.java_exception.getClass().getName():
            return False
        raise
