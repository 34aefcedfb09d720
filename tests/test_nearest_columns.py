"""Nearest columns against NumPy, with ties, empty columns and lines in any order."""

import random

import numpy as np

from kestrel.operators.matrix import nearest_columns, unit_columns
from kestrel.sources.sparse import parse_sparse_lines


def test_equals_numpy_in_any_line_order(spark):
    draw = np.random.default_rng(5)
    dense = draw.integers(-2, 6, (40, 25)) * (draw.random((40, 25)) < 0.3)
    dense[:, 3], dense[:, 7], dense[:, 11], dense[:, 12] = dense[:, 4], 2 * dense[:, 4], 0, -dense[:, 4]
    lines = [f"{i} " + " ".join(f"{j}:{v}" for j, v in enumerate(row) if v) for i, row in enumerate(dense)]
    lines += ["0 1:5", "0 1:-5"]  # they cancel out
    length = np.sqrt((dense ** 2).sum(0))
    cosine = np.round((dense.T @ dense) / np.maximum(np.outer(length, length), 1e-30), 12)
    expected = set()
    for j in range(25):
        others = [(-cosine[j, x], x) for x in range(25) if x != j and cosine[j, x] > 0]
        expected |= {(j, rank, x) for rank, (_, x) in enumerate(sorted(others)[:4], 1)}
    for seed in (1, 2):
        random.Random(seed).shuffle(lines)
        m = parse_sparse_lines(spark.createDataFrame([(x,) for x in lines], "value string"), n_cols=25)
        got = nearest_columns(unit_columns(m.entries), 4)
        assert {(r["j"], r["rank"], r["neighbour"]) for r in got.collect()} == expected
        assert all(abs(cosine[r["j"], r["neighbour"]] - r["cosine"]) < 1e-9 for r in got.collect())


def test_best_of_each_task_before_the_shuffle(spark):
    unit = spark.createDataFrame([(1, 0, 1.0), (1, 1, 1.0)], "i long, j int, v double")
    plan = nearest_columns(unit)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
