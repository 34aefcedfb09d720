"""A store for batches that may be delivered more than once.

Rows lie in one folder per key, each with the delivery that it came in. A list
of batches says which delivery counts for each: the last one. So a batch that
comes again replaces its earlier rows without a change to any file, and a
delivery that broke off half-way is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import many_folders
from kestrel.sources import fs


def load_delivery(rows: DataFrame, store: str, key: str, batch: str) -> None:
    """Add a delivery of whole batches to ``store``. Only folders of keys that have rows in it gain files. Deliveries
    are loaded one after the other, not at the same time."""
    spark, delivery = rows.sparkSession, uuid.uuid4().hex
    listed = f"{store}/batches"
    last = spark.read.parquet(listed).agg(F.max("number")).first()[0] if fs.exists(spark, listed) else None
    own = F.lit(delivery).alias("delivery")
    with many_folders(spark):
        rows.select("*", own).hint("rebalance", key).write.mode("append").partitionBy(key).parquet(f"{store}/rows")
    rows.select(F.col(batch).alias("batch"), own, F.lit((last or 0) + 1).alias("number")).distinct() \
        .write.mode("append").parquet(listed)


def stored_rows(spark: SparkSession, store: str, like: DataFrame, batch: str) -> DataFrame:
    """The rows that count, with the columns of ``like``: of each batch, those of its last delivery."""
    latest = spark.read.schema("batch string, delivery string, number int").parquet(f"{store}/batches") \
        .groupBy(F.col("batch").alias(batch)).agg(F.max_by("delivery", "number").alias("delivery"))
    with many_folders(spark):
        rows = spark.read.schema(like.select("*", F.lit("").alias("delivery")).schema).parquet(f"{store}/rows")
    return rows.join(latest, [batch, "delivery"], "left_semi").select(*like.columns)
