"""A training corpus from raw documents, in stages that each read the last one's written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import apart_from, free_name
from kestrel.llm.decontaminate import find_leaks
from kestrel.llm.jaccard import near_duplicate_classes
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import keep_good
from kestrel.llm.secrets import COLUMN as SECRETS
from kestrel.llm.secrets import find_secrets
from kestrel.session import scratch_folder
from kestrel.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: five-word shingles, similarity 0.8.

    It is the one with the smallest ``doc_id``. Rows that repeat an id are rows like others, and so are those with a
    null id, which stay if no row with an id is in their group.
    """
    folder = scratch_folder(spark, "row_keys")
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, F.monotonically_increasing_id())
    keyed.write.parquet(folder)  # a key must not change when rows are read again
    keyed = spark.read.schema(keyed.schema).parquet(folder)
    classes = near_duplicate_classes(keyed.select(F.col(row).alias("doc_id"), "text"), shingle_words=5, similarity=0.8)
    first = classes.select(F.col("doc_id").alias(row), "component_id").join(keyed.select(row, "doc_id"), row) \
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row))
    return keyed.join(first, row, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take benchmark passages out of the texts."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _resized(apart_from("leaks", lambda df: find_leaks(df, benchmark, remove=True), docs), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secret values."""
    return _resized(apart_from(SECRETS, lambda df: find_secrets(df, mask="[SECRET]"), docs), docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", good_documents), ("near duplicates", one_of_each_group),
          ("benchmark decontamination", without_benchmark), ("secret scans", without_secrets),
          ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is written to a table of its own and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, data_dir)
        out.write.parquet(f"{folder}/{i}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{i}")
    return docs


def _resized(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` of the changed texts where there is such a column."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)
