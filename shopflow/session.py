"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "shopflow", **conf: str) -> SparkSession:
    """A SparkSession with adaptive execution on and the time zone pinned to UTC.

    Extra settings are passed as keyword arguments with dots replaced by
    underscores, e.g. ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job output.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). In
    local mode, when none is set, a fresh folder is made and set; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under :func:`work_root`."""
    return "/".join([work_root(spark), *parts])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds, in order; none if it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath)) if fs.exists(hpath) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
