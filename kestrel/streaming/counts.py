"""Running counts over streams with Structured Streaming.

A stream is read from a file source (any folder or file pattern of Parquet
or text) or a socket; the aggregation state lives in the query's
checkpoint folder, so a restarted query resumes from its last committed
micro-batch without losing or double counting rows. Every trigger emits
the complete result, which is written whole to an output folder; the last
completed write is the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.fs import committed_attempt, list_names, new_attempt


def stream_files(spark: SparkSession, folder: str, fmt: str = "parquet", name_glob: str | None = None,
                 schema: T.StructType | None = None, max_files: int = 1) -> DataFrame:
    """A streaming DataFrame over the files in ``folder`` (only those whose
    name matches ``name_glob`` when given), at most ``max_files`` new files
    per micro-batch."""
    opts = {"pathGlobFilter": name_glob} if name_glob else {}
    if schema is None:
        schema = spark.read.format(fmt).options(**opts).load(folder).schema
    return (spark.readStream.format(fmt).schema(schema).options(**opts)
            .option("maxFilesPerTrigger", max_files).load(folder))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines (``value``) from a socket source."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Words split on single spaces (empty strings dropped, case kept) with
    their running counts."""
    words = lines.select(F.explode(F.split(F.col(value), " ")).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def clicks_by_item(log: DataFrame) -> DataFrame:
    """Running rows, click sums and latest event time per item; late rows
    are counted (no watermark drops them)."""
    return log.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("clicks").alias("clicks"),
                                      F.max("logged_at").alias("last_seen"))


def user_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions: runs of rows less than ``gap_minutes`` apart, with their
    rows, distinct items and clicks. There is no watermark, so a row counts
    however late it comes, and may join two sessions into one; in turn every
    session stays in the state."""
    # Spark also joins rows that are exactly the gap apart.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    return log.groupBy("user_id", F.session_window("logged_at", gap)).agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.count("*").alias("rows"),
        F.size(F.collect_set("item_id")).cast("long").alias("items"), F.sum("clicks").alias("clicks")) \
        .drop("session_window")


def run_complete(result: DataFrame, out: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True) -> None:
    """Run a streaming aggregation in complete mode, writing the whole
    result to ``out`` on every trigger, until the available input is done
    (or forever when ``available_now`` is False)."""
    def emit(batch: DataFrame, epoch: int) -> None:
        # Each trigger's complete result goes to its own folder; nothing is
        # overwritten, and a retried trigger writes a second, equal attempt.
        batch.write.parquet(new_attempt(f"{out}/epoch={epoch:012d}"))

    writer = (result.writeStream.outputMode("complete").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def latest_result(spark: SparkSession, out: str) -> DataFrame | None:
    """The complete result of the last committed trigger under ``out``."""
    for name in sorted(list_names(spark, out), reverse=True):
        if name.startswith("epoch="):
            path = committed_attempt(spark, f"{out}/{name}")
            if path:
                return spark.read.parquet(path)
    return None
