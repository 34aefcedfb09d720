"""Hashed term features, in rows form ``(doc, bucket, count)`` and in vector
form for ``pyspark.ml`` estimators.

Rows form: tokens are exploded and hashed, and counted per document and
bucket. Vector form: ``HashingTF`` with
the same hash and bucket count, then ``IDF`` fitted on the rows chosen for
training. In both, ``idf = ln((N + 1) / (df + 1))`` with no length
normalization.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import bucket_column

BUCKETS = 5000


def term_counts(docs: DataFrame, doc: str, tokens: str, buckets: int = BUCKETS) -> DataFrame:
    """``(doc, bucket, count)`` for every document and bucket holding at
    least one token."""
    terms = docs.select(doc, F.explode(tokens).alias("term")).filter(F.col("term").isNotNull())
    return (terms.select(doc, bucket_column(F.col("term"), buckets).alias("bucket"))
            .groupBy(doc, "bucket").agg(F.count(F.lit(1)).alias("count")))


def idf_weights(counts: DataFrame, doc: str, n_docs: int | Column) -> DataFrame:
    """``(bucket, df, idf)`` from term counts (one row per document and
    bucket, as :func:`term_counts` gives); ``n_docs`` is N."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return (counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .select("bucket", "df", F.log((n + 1) / (F.col("df") + 1)).alias("idf")))


def tf_idf(counts: DataFrame, doc: str, n_docs: int) -> DataFrame:
    """``(doc, bucket, tf, idf, weight)``. The idf table has at most one row
    per bucket, so it is broadcast."""
    idf = idf_weights(counts, doc, n_docs)
    return (counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select(doc, "bucket", F.col("count").alias("tf"), "idf",
                    (F.col("count") * F.col("idf")).alias("weight")))


def hashed_tf(df: DataFrame, tokens: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``_tf``: raw term counts per hash bucket as a sparse vector."""
    return HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=buckets).transform(df)


def vector_tfidf(df: DataFrame, tokens: str, train: Column, buckets: int = BUCKETS,
                 out: str = "features"):
    """Add a TF-IDF vector column; the IDF is fitted on rows where ``train``
    holds. Returns (transformed frame, fitted IDF model)."""
    tf = hashed_tf(df, tokens, buckets)
    idf = IDF(inputCol="_tf", outputCol=out).fit(tf.filter(train))
    return idf.transform(tf).drop("_tf"), idf
