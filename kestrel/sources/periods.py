"""Period folders: write a table into ``key=label`` folders and read back
only the folders of a range.

Labels are unpadded ``year-month`` (``2024-3``). The range read is one scan
with a filter on the partition column, which Spark resolves against the
folder names before listing files (``PartitionFilters`` in the plan), so
folders outside the range are never opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import utc_date


def month_label(ts: Column) -> Column:
    """Unpadded ``year-month`` label (UTC) of a timestamp."""
    d = utc_date(ts)
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"))


def month_labels(first: str, last: str) -> list[str]:
    """Labels of the months from ``first`` to ``last`` inclusive (a parameter
    range, not data)."""
    y0, m0 = (int(x) for x in first.split("-"))
    y1, m1 = (int(x) for x in last.split("-"))
    out, y, m = [], y0, m0
    while (y, m) <= (y1, m1):
        out.append(f"{y}-{m}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def write_by_period(df: DataFrame, root: str, key: str, mode: str = "error") -> T.StructType:
    """Write ``df`` as Parquet into one ``key=label`` folder per label.

    Rows are rebalanced by the key first, so each folder gets few files,
    while adaptive execution splits a hot label over several tasks instead
    of sending all its rows to one. Returns the schema to read the folders
    back with (the key as text).
    """
    df.hint("rebalance", key).write.mode(mode).partitionBy(key).parquet(root)
    return T.StructType([f for f in df.schema.fields if f.name != key]
                        + [T.StructField(key, T.StringType())])


def read_periods(spark: SparkSession, root: str, key: str, first: str, last: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read only the month folders from ``first`` to ``last``."""
    labels = month_labels(first, last)
    reader = spark.read
    if schema is None:
        # Read the folder names as text, never as dates or numbers.
        data_schema = spark.read.parquet(root).schema
        fields = [f for f in data_schema.fields if f.name != key]
        schema = T.StructType(fields + [T.StructField(key, T.StringType())])
    return reader.schema(schema).parquet(root).filter(F.col(key).isin(labels))
