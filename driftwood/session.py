"""Session helpers: building a session and finding the shared work folder.

Jobs that write state (topic folders, stream checkpoints, tables, reports) put it
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "driftwood",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps day and hour buckets independent of the machine. AQE
    re-plans joins and coalesces shuffle partitions at run time, and splits skewed
    join partitions, which matters for the feed's hot post ids.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    A local run without it (tests, a laptop) gets a fresh private folder under the
    system temp dir, registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftwood-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written under its :func:`run_folder` and needs no more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def sql_name(text: str) -> str:
    """Turn a run label into a safe SQL identifier fragment."""
    return "".join(ch if ch.isalnum() else "_" for ch in text).lower()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file (not a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_dir) of the entries directly under a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def create_database(spark: SparkSession, name: str) -> None:
    """Create a database if absent, with its folder in the shared checkpoint folder.

    Without a location the folder would go under ``spark.sql.warehouse.dir``, by
    default a path relative to the process's working directory.
    """
    location = os.path.join(ensure_checkpoint_dir(spark), "warehouse", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
