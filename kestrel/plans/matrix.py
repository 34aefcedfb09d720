"""Jobs on the sparse matrix stored as ``rowId col:value ...`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import matrix as M
from kestrel.session import scratch_folder
from kestrel.sources.sparse import SparseMatrix, parse_sparse_lines
from kestrel.sources.tables import read_table

N_COLS = 5000


def load_matrix(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> SparseMatrix:
    """The matrix of the ``sparse_rows`` table (or of the given lines)."""
    if lines is None:
        lines = read_table(spark, data_dir, "sparse_rows").select("value")
    return parse_sparse_lines(lines, "value", N_COLS)


def sparse_rows_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinate entries ``(i, j, v)``."""
    m = load_matrix(spark, data_dir)
    return m.entries.select("i", "j", "v")


def sparse_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, stored entry count and grand total."""
    s = M.summary(load_matrix(spark, data_dir))
    return s


def sparse_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and entry count of every row (0 for empty rows)."""
    return M.row_sums(load_matrix(spark, data_dir))


def sparse_column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every column 0..4999 (0 for empty columns)."""
    return M.column_sums(load_matrix(spark, data_dir))


def sparse_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A^T A`` for every column pair that shares a row."""
    return M.gram(load_matrix(spark, data_dir))


def similar_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns most like each column, by cosine. The matrix scaled to
    unit columns is written first, as entries."""
    folder = scratch_folder(spark, "unit_columns")
    unit = M.unit_columns(load_matrix(spark, data_dir).entries)
    unit.write.parquet(folder)
    return M.nearest_columns(spark.read.schema(unit.schema).parquet(folder))
