"""Sparse-matrix algebra on coordinate tables ``(i, j, v)``.

Products are joins on the shared index followed by a keyed sum (partial
aggregation runs right after the join, before any shuffle); element-wise
operators are joins or unions on ``(i, j)``. A vector is a table
``(j, x)``; a dense vector of the column count is broadcast only when that
count is within a fixed bound, otherwise it is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.sparse import ZERO, SparseMatrix

# Largest vector (entries) sent whole to every task.
BROADCAST_ENTRIES = 5_000_000


def _vector(x: DataFrame, bound: int | None) -> DataFrame:
    x = x.select(F.col("j").cast("int").alias("j"), F.col("x").cast("double").alias("x"))
    return F.broadcast(x) if bound is not None and bound <= BROADCAST_ENTRIES else x


def summary(m: SparseMatrix) -> DataFrame:
    """Row count (distinct row ids), column count, stored entries and total,
    from one aggregation over both tables."""
    both = m.rows.select(F.lit(1).alias("r"), F.lit(0).alias("e"), F.lit(None).cast("double").alias("v")) \
        .unionByName(m.entries.select(F.lit(0).alias("r"), F.lit(1).alias("e"), "v"))
    return both.agg(F.sum("r").cast("long").alias("rows"), F.lit(m.n_cols).cast("int").alias("cols"),
                    F.sum("e").cast("long").alias("entries"),
                    F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"))


def row_sums(m: SparseMatrix) -> DataFrame:
    """``(i, total, entries)`` for every row id; empty rows give 0."""
    s = m.entries.groupBy("i").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("entries"))
    return m.rows.join(s, "i", "left").select(
        "i", F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))


def column_sums(m: SparseMatrix) -> DataFrame:
    """``(j, total)`` for every column ``0 .. n_cols - 1``; empty columns give 0."""
    spark = m.entries.sparkSession
    s = m.entries.groupBy("j").agg(F.sum("v").alias("total"))
    cols = spark.range(m.n_cols).select(F.col("id").cast("int").alias("j"))
    return cols.join(s, "j", "left").select("j", F.coalesce("total", F.lit(0.0)).alias("total"))


def matvec(m: SparseMatrix, x: DataFrame, dense: bool = True) -> DataFrame:
    """``y = A x`` as ``(i, y)`` for every row id; absent vector entries are 0.

    ``x`` is ``(j, x)``; a dense vector must cover the column count.
    """
    vec = _vector(x, m.n_cols if dense else None)
    y = m.entries.join(vec, "j").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("y"))
    return m.rows.join(y, "i", "left").select("i", F.coalesce("y", F.lit(0.0)).alias("y"))


def row_dot(m: SparseMatrix, x: DataFrame, rows: DataFrame) -> DataFrame:
    """Dot products of the chosen rows (``(i)``) that exist in the matrix."""
    chosen = m.rows.join(rows.select("i").distinct(), "i", "left_semi")
    sub = SparseMatrix(m.entries.join(chosen, "i", "left_semi"), chosen, m.n_cols)
    return matvec(sub, x).withColumnRenamed("y", "dot")


def hadamard(a: SparseMatrix, b: SparseMatrix) -> DataFrame:
    """Element-wise product: ``(i, j, v)`` for coordinates stored in both."""
    _same_shape(a, b)
    return (a.entries.join(b.entries.withColumnRenamed("v", "w"), ["i", "j"])
            .select("i", "j", (F.col("v") * F.col("w")).alias("v")))


def add(a: SparseMatrix, b: SparseMatrix) -> DataFrame:
    """Element-wise sum; absent entries count 0 and near-zero sums are dropped."""
    _same_shape(a, b)
    return (a.entries.unionByName(b.entries).groupBy("i", "j").agg(F.sum("v").alias("v"))
            .filter(F.abs("v") >= ZERO))


def transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two coordinate tables: join ``a.j = b.i`` and sum per
    ``(a.i, b.j)``. Each output cell is partially summed on the task that
    produced it, so the shuffle carries at most one row per cell per task."""
    left = a.select(F.col("i").alias("r"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("k"), F.col("j").alias("c"), F.col("v").alias("bv"))
    return (left.join(right, "k").groupBy("r", "c")
            .agg(F.sum(F.col("av") * F.col("bv")).alias("v"))
            .select(F.col("r").alias("i"), F.col("c").alias("j"), "v"))


def half_gram(entries: DataFrame) -> DataFrame:
    """``A^T A`` as ``(j1, j2, v)`` for column pairs sharing a row, ``j1 <= j2``
    only: the product is symmetric."""
    a = entries.select("i", F.col("j").cast("int").alias("j1"), F.col("v").alias("v1"))
    b = entries.select("i", F.col("j").cast("int").alias("j2"), F.col("v").alias("v2"))
    return (a.join(b, "i").filter("j1 <= j2").groupBy("j1", "j2")
            .agg(F.sum(F.col("v1") * F.col("v2")).alias("v")))


def gram(m: SparseMatrix) -> DataFrame:
    """``A^T A`` as ``(j1, j2, v)`` for column pairs sharing a row."""
    cell, mirrored = F.struct("j1", "j2"), F.struct(F.col("j2").alias("j1"), F.col("j1").alias("j2"))
    both = F.when(F.col("j1") < F.col("j2"), F.array(cell, mirrored)).otherwise(F.array(cell))
    return half_gram(m.entries).select(F.explode(both).alias("c"), "v").select("c.j1", "c.j2", "v")


def unit_columns(entries: DataFrame) -> DataFrame:
    """The matrix with every column divided by its length (the root of its sum of squares): the product with the
    inverse of the diagonal matrix of lengths, which needs one join, as each column meets one number."""
    lengths = entries.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("d")).withColumnRenamed("j", "i")
    factors = inverse_diagonal(lengths).select("j", F.col("v").alias("_factor"))
    return entries.join(factors, "j").select("i", "j", (F.col("v") * F.col("_factor")).alias("v"))


def nearest_columns(unit: DataFrame, count: int = 10, places: int = 12) -> DataFrame:
    """``j, rank, neighbour, cosine``: for each column of a matrix of unit columns, the ``count`` others that are most
    like it, by their cosine rounded to ``places``, ties by the lower column. Only cosines above 0 count.

    Each pair is summed once and then given to both columns. Tasks keep their own best of each column before the
    shuffle that ranks them."""
    pairs = half_gram(unit).where("j1 < j2").withColumn("_rounded", F.round("v", places)).where("_rounded > 0")
    one_way = lambda a, b: F.struct(F.col(a).alias("j"), F.col(b).alias("neighbour"))
    both = pairs.select(F.explode(F.array(one_way("j1", "j2"), one_way("j2", "j1"))).alias("p"), "v", "_rounded")
    place = Window.partitionBy("j").orderBy(F.desc("_rounded"), "neighbour")
    return both.select("p.*", "v", "_rounded").withColumn("rank", F.row_number().over(place)) \
        .where(F.col("rank") <= count).select("j", "rank", "neighbour", F.col("v").alias("cosine"))


def scale(entries: DataFrame, c: float) -> DataFrame:
    """Scalar multiple."""
    return entries.withColumn("v", F.col("v") * F.lit(c))


def identity(spark, n: int) -> DataFrame:
    """n x n identity as coordinates."""
    return spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("v"))


def inverse_diagonal(d: DataFrame) -> DataFrame:
    """Diagonal matrix of ``1 / d`` from ``(i, d)`` with nonzero d."""
    return d.filter(F.col("d") != 0).select("i", F.col("i").alias("j"), (1.0 / F.col("d")).alias("v"))


def _same_shape(a: SparseMatrix, b: SparseMatrix) -> None:
    if a.n_cols != b.n_cols:
        raise ValueError(f"column counts differ: {a.n_cols} and {b.n_cols}")
