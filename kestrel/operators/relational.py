"""Keyed and global aggregations, top-k and ordered lists.

All are single built-in aggregations with partial (map-side) aggregation,
except where a result must hold a whole group's values in one row (the
gathered and joined lists); those keep only the needed columns and sort
inside the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import positions_in_groups


def totals(df: DataFrame, col: str) -> DataFrame:
    """Global row count, non-null count, sum and mean of ``col``."""
    c = F.col(col)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(c).alias("clicked"),
                  F.sum(c).alias("total"), F.avg(c).alias("mean"))


def sum_by_key(df: DataFrame, key: str | list[str], col: str, name: str = "total") -> DataFrame:
    """Keyed row count and sum of non-null values (null when all are null)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(col).alias(name))


def group_values(df: DataFrame, key: str, col: str) -> DataFrame:
    """Each key's values (repeats kept, sorted) and its distinct count."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(col)).alias("values"),
                               F.count_distinct(col).alias("distinct"))


def concat_by_key(df: DataFrame, key: Column, col: str, sep: str = "|") -> DataFrame:
    """Join each key's strings with ``sep``, repeats kept, sorted by code point."""
    return df.groupBy(key.alias("key")).agg(
        F.array_join(F.array_sort(F.collect_list(col)), sep).alias("joined"))


def merge_in_order(df: DataFrame, key: str, col: str, order: str, sep: str = ",") -> DataFrame:
    """Join each key's values with ``sep`` in ascending ``order``, repeats kept."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias("merged"))


def lists_in_parts(df: DataFrame, key: str, col: str, order: list[Column], size: int) -> DataFrame:
    """``key, part, values``: each key's values in ``order``, cut into parts of ``size`` (numbered from 1; only a key's
    last part may be shorter). However many values a key has, no row and no task holds them all."""
    placed = positions_in_groups(df, key, order, "_place")
    part = (F.floor((F.col("_place") - 1) / size) + 1).cast("int").alias("part")
    listed = F.array_sort(F.collect_list(F.struct("_place", col)))
    return placed.groupBy(key, part).agg(listed.alias("_rows")).select(key, "part", F.col(f"_rows.{col}").alias("values"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank. Each task keeps
    only its own best k rows before the final merge, so nothing is fully sorted."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first n rows in a repeatable order (the order must be total)."""
    return top_k(df, order, n, "position")


def sql(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the
    given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def after(df: DataFrame, ts_col: str, instant: str) -> DataFrame:
    """Rows whose timestamp is strictly later than ``instant`` (ISO text with
    an offset, such as ``2014-08-26T00:00:00+00:00``); null timestamps drop
    out. The instant is absolute, so the session time zone does not matter."""
    cut = F.to_timestamp(F.lit(instant), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return df.filter(F.col(ts_col) > cut)
