"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.fs import content_signature


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (columns pruned and filters
    pushed into the scan by Catalyst as the query needs them)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str, columns: list[str] | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Parquet scan of one or more datasets; ``key=value`` folders become
    columns, and filters on them prune folders."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(*paths)
    return df.select(*columns) if columns else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_signature(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Size, file count and modification time of a table, from one metadata
    call; keys resumable state to the data it was computed from."""
    return content_signature(spark, table_path(data_dir, name))
