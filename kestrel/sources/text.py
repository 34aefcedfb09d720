"""Text lines in and out: one row per UTF-8 line, compression chosen by the
file extension on read and by an option on write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of every file under ``path``; ``.gz``,
    ``.bz2`` and other codecs are recognised by extension."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, compression: str | None = None, mode: str = "error") -> None:
    """Write a single string column as lines; ``compression`` e.g. ``gzip``."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
