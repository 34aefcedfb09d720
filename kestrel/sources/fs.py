"""Folder checks through Hadoop's FileSystem API, so they work the same on
local disk, HDFS or object stores. Only metadata passes through the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_attempt(folder: str) -> str:
    """A fresh ``run-<id>`` subfolder of ``folder`` for one write attempt.
    Writing each attempt to its own folder means nothing is ever
    overwritten or deleted; readers take a committed attempt."""
    import uuid
    return f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:16]}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """A committed (``_SUCCESS``) ``run-*`` subfolder of ``folder``, or None.
    When several exist (a retried write) they hold the same rows; the first
    by name is taken."""
    for name in sorted(list_names(spark, folder)):
        if name.startswith("run-") and is_complete(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def content_signature(spark: SparkSession, path: str) -> tuple:
    """``(path, bytes, files, modified)`` of a file or folder from one
    metadata call, used to key resumable state to the data it was built
    from without listing every file on the driver."""
    fsys, p = _fs_and_path(spark, path)
    summary = fsys.getContentSummary(p)
    return (str(fsys.makeQualified(p)), int(summary.getLength()), int(summary.getFileCount()),
            int(fsys.getFileStatus(p).getModificationTime()))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write an empty ``_SUCCESS`` marker into ``path`` (for writers, such as
    model savers, that do not leave one)."""
    fs, p = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(p, False).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    fsys, p = _fs_and_path(spark, path)
    return bool(fsys.exists(p) and fsys.getFileStatus(p).isDirectory())
