"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder that iterative jobs write their state to."""

from __future__ import annotations

import hashlib
import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every kestrel job assumes: UTC wall clock, adaptive execution
# (runtime broadcast conversion, partition coalescing, skew-join splitting).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "kestrel", extra: dict | None = None) -> SparkSession:
    """A local-mode session with kestrel's settings and the UI turned off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "16g"))
    for k, v in {**BASE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for k, v in BASE_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job state lives directly under the configured folder, so a restarted
    application finds what an earlier one wrote (Spark's own checkpoints go
    to a per-context subfolder of it). On a cluster the setting must be
    made; only in local mode, when it is unset, a fresh folder is made.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def state_folder(spark: SparkSession, job: str, *key_parts) -> str:
    """A per-job folder under the checkpoint root, keyed by the library
    version, the job's inputs and its parameters, so that a restarted run
    finds its own earlier state and never state written by other code."""
    from kestrel import __version__
    digest = hashlib.sha1(repr((__version__,) + key_parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/kestrel-state/{job}/{digest}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder under the checkpoint root for one run."""
    return (f"{checkpoint_root(spark)}/kestrel-scratch/{job}/"
            f"run-{os.getpid()}-{hashlib.sha1(os.urandom(16)).hexdigest()[:12]}")


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def many_folders(spark: SparkSession, open_files: int = 0):
    """Settings for writing or opening a table of very many small folders,
    where each folder costs far more than its bytes.

    Shuffled rows stay in all their partitions, so that every core makes its
    share of the folders (merged by size, a few tasks would make them all),
    and a listing takes a few tasks a core, not one for each folder.

    A task that writes keeps up to ``open_files`` files open and sends each
    row straight to its own; only rows that come after a task has met more
    folders than that are sorted first, as all rows are by default.
    """
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(32, 4 * spark.sparkContext.defaultParallelism))}
    if open_files:
        wanted["spark.sql.maxConcurrentOutputFileWriters"] = str(open_files)
    return _settings(spark, wanted)


def small_files(spark: SparkSession):
    """Settings for jobs that read very many small files.

    Spark counts each file as 4 MB more than it has, so a task gets about 32
    of them, and starting it costs more than reading them. Counted as 256 KB
    more, hundreds share a task; every core still gets its part, and no task
    reads more bytes than before. A scan takes these settings when it runs,
    not when its DataFrame is made.
    """
    return _settings(spark, {"spark.sql.files.openCostInBytes": str(256 << 10)})


def right_size(df, rows: int, rows_per_partition: int = 1_000_000):
    """Fewer partitions for a small cached input that many jobs will scan
    (about ``rows_per_partition`` rows each; never more than it has). With
    one partition an ungrouped aggregate needs no exchange at all."""
    want = max(1, -(-rows // rows_per_partition))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20,
                 max_partitions: int = 200_000) -> dict[str, str]:
    """Settings for running kestrel's jobs on a large cluster.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (at least two per core, at most ``max_partitions``) and adaptive
    execution merges small ones and splits skewed ones at run time; scans
    split files into pieces of the same size. Broadcasts chosen by Spark
    itself stay small; kestrel's own broadcasts are of bounded sides only.
    """
    parts = max(2 * cores, min(max_partitions, -(-input_bytes // partition_bytes)))
    return {
        **BASE_CONF,
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 << 20),
    }
