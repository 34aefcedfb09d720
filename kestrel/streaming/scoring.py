"""Scoring a stream with a saved model: every arriving row is scored once and appended to a table of files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources import fs


def saved_pipeline(spark: SparkSession, folder: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The pipeline stored under ``folder``, by this run or an earlier one, as loaded from there."""
    path = fs.committed_attempt(spark, folder)
    if path is None:
        path = fs.new_attempt(folder)
        fit().write().save(f"{path}/pipeline")
        fs.mark_complete(spark, path)
    return PipelineModel.load(f"{path}/pipeline")


def append_rows(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> None:
    """Append the rows of a stream to Parquet files under ``out``, until the available input is done (or for ever).

    The checkpoint remembers what has been read, and the folder's own log which batches are complete. So a query that
    stops at any point and starts again neither loses rows nor writes any twice.
    """
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out) \
        .option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()


def appended_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows of all complete batches so far."""
    return spark.read.schema(schema).parquet(out) if fs.exists(spark, out) else spark.createDataFrame([], schema)
