"""Sparse matrices stored as text lines ``rowId col:value col:value ...``.

A matrix is kept as a coordinate table ``(i bigint, j int, v double)`` plus
the set of row ids and a column count; zeros are never stored. Parsing is
all Column expressions: split on white space, explode the ``j:v`` tokens,
keep the well-formed ones, and sum repeated coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number, optionally signed, optionally in exponent form.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ZERO = 1e-9


@dataclass
class SparseMatrix:
    entries: DataFrame   # (i bigint, j int, v double), |v| >= ZERO, one row per (i, j)
    rows: DataFrame      # (i bigint), every row id, empty rows included
    n_cols: int


def parse_sparse_lines(lines: DataFrame, value: str = "value", n_cols: int = 5000) -> SparseMatrix:
    """Parse ``rowId col:value ...`` lines.

    The first token must be an integer row id, else the line is skipped;
    later tokens count when they are ``j:v`` with integer ``0 <= j < n_cols``
    and decimal ``v``; others are skipped. Equal ``(i, j)`` add up across
    lines, and sums with absolute value below 1e-9 are dropped.
    """
    tokens = F.split(F.regexp_replace(F.col(value), r"^\s+|\s+$", ""), r"\s+")
    parsed = (lines.select(tokens.alias("t"))
              .filter(F.element_at("t", 1).rlike(r"^[+-]?[0-9]+$"))
              .select(F.element_at("t", 1).try_cast("bigint").alias("i"), "t")
              .filter(F.col("i").isNotNull()))
    rows = parsed.select("i").distinct()
    tok = (parsed.select("i", F.explode(F.slice("t", 2, F.size("t") - 1))
                         .alias("tok"))
           .filter(F.col("tok").rlike(rf"^[0-9]+:{DECIMAL}$")))
    j = F.substring_index("tok", ":", 1).try_cast("int")
    v = F.expr("substr(tok, instr(tok, ':') + 1)").try_cast("double")
    cells = tok.select("i", j.alias("j"), v.alias("v")).filter(
        F.col("j").between(0, n_cols - 1) & F.col("v").isNotNull())
    entries = (cells.groupBy("i", "j").agg(F.sum("v").alias("v"))
               .filter(F.abs("v") >= ZERO))
    return SparseMatrix(entries, rows, n_cols)
