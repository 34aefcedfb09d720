"""User functions callable from SQL.

Scalar functions are Arrow-batched pandas UDFs. The user aggregate keeps a
(sum, count) buffer: the per-row update is done by Spark's own ``sum`` and
``count`` (partial aggregation on every task, nulls skipped), and only the
small per-bucket buffers reach the pandas merge-and-evaluate step, so no
task ever holds a whole group's rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: str = "string"):
    """Wrap a Series -> Series function as a vectorized UDF."""
    return F.pandas_udf(fn, return_type)


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: str = "string"):
    """Register a Series -> Series function under a SQL name; returns the UDF."""
    udf = scalar_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def apply_udf(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
              return_type: str = "string", name: str | None = None) -> Column:
    """Column expression applying ``fn`` to ``col``."""
    return scalar_udf(fn, return_type)(F.col(col)).alias(name or col)


def upper_text(s: pd.Series) -> pd.Series:
    """Unicode upper case (full case mapping, so 'ß' becomes 'SS'); nulls stay null."""
    return s.str.upper()


def _merge_average(total: pd.Series, count: pd.Series) -> float:
    n = count.sum()
    return float(total.sum()) / float(n) if n > 0 else None


def register_average(spark: SparkSession, name: str = "merge_average"):
    """Register the (sum, count) merge-and-evaluate aggregate under ``name``.

    Call it over partial buffers: ``name(sum(x), count(x))`` computed per
    bucket by Spark; the result is null when no value was counted.
    """
    udf = F.pandas_udf(_merge_average, "double")
    spark.udf.register(name, udf)
    return udf


def average_sql(table: str, col: str, name: str = "merge_average", buckets: int = 64,
                bucket_key: str | None = None) -> str:
    """SQL calling the registered aggregate: Spark builds one (sum, count)
    buffer per bucket, skipping nulls, then the aggregate merges them. One
    empty buffer is always added, so an empty table still gives one (null)
    row."""
    key = bucket_key or col
    return (f"SELECT {name}(s, n) AS average_{col} FROM ("
            f"SELECT sum({col}) AS s, count({col}) AS n FROM {table} "
            f"GROUP BY pmod(hash({key}), {buckets}) "
            f"UNION ALL SELECT CAST(NULL AS BIGINT) AS s, CAST(0 AS BIGINT) AS n)")


def arithmetic_mean(values: pd.Series) -> float | None:
    """The mean of the values that are not null; null if there are none."""
    values = values.dropna()
    return float(values.mean()) if len(values) else None


def geometric_mean(values: pd.Series) -> float | None:
    """The geometric mean of the positive values; null if there are none."""
    values = values[values > 0].astype(float)
    return float(np.exp(np.log(values).mean())) if len(values) else None


def tally(values: pd.Series) -> int:
    """How many values are not null."""
    return int(values.count())


AGGREGATES = {"arithmetic_mean": (arithmetic_mean, "double"), "geometric_mean": (geometric_mean, "double"),
              "tally": (tally, "bigint")}


def register_aggregates(spark: SparkSession) -> None:
    """Register the aggregates above under their names, for grouped SQL over any numeric column.

    A Python aggregate gets all values of a group at once. Where a group may be large, group by a further key too and
    combine the parts by their tallies, as :func:`means_by_key` does."""
    for name, (fn, kind) in AGGREGATES.items():
        spark.udf.register(name, F.pandas_udf(fn, kind))


def means_by_key(spark: SparkSession, table: str, keys: list[str], column: str) -> DataFrame:
    """``keys, rows, average, geometric_mean`` of a view's numeric column, by the registered aggregates.

    They see one scanned part of the table at a time, so no task holds a whole group, however large. The parts' means
    are then weighted by how many values each stands for, which gives the same as one mean over all."""
    register_aggregates(spark)
    by = ", ".join(keys)
    return spark.sql(f"""
        WITH parts AS (SELECT {by}, {column}, 1 AS one, spark_partition_id() AS part FROM {table}),
        means AS (
            SELECT {by}, tally(one) AS n, arithmetic_mean({column}) AS mean, tally({column}) AS filled,
                   geometric_mean({column}) AS geometric, tally(CASE WHEN {column} > 0 THEN {column} END) AS positive
            FROM parts GROUP BY {by}, part)
        SELECT {by}, sum(n) AS rows, try_divide(sum(mean * filled), sum(filled)) AS average,
               exp(try_divide(sum(ln(geometric) * positive), sum(positive))) AS geometric_mean
        FROM means GROUP BY {by}""")


def map_batches(df: DataFrame, setup: Callable[[], object],
                fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row, with a costly ``setup`` (a
    model, a lexicon, a connection) done once per partition rather than per
    row. ``fn(state, batch)`` maps one Arrow batch to a pandas frame of
    ``schema``."""
    def run(batches):
        state = setup()
        for batch in batches:
            yield fn(state, batch)
    return df.mapInPandas(run, schema)
