"""Hadoop SequenceFiles of key-value records. Spark exposes them only through
the RDD API, so this is the one place kestrel uses RDDs.

Keys and values are stored as ``Text``: from Python, small integers reach
the JVM as 32-bit values, so a ``LongWritable`` key class cannot be forced;
the reader casts the key back to ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` of every row as a SequenceFile folder."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass=TEXT, valueClass=TEXT)


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """A SequenceFile folder as a ``(key, value string)`` table."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    df = spark.createDataFrame(rdd, "key string, value string")
    return df.select(F.col("key").cast(key_type).alias("key"), "value")
