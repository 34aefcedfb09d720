"""Sparse-matrix operators against NumPy on a small matrix written as text
lines here, including malformed tokens and repeated coordinates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import matrix as M
from kestrel.sources.sparse import parse_sparse_lines

# Made-up matrix lines: repeats add up, bad tokens are skipped, line 'x' has no row id.
LINES = ["0 0:1.5 2:-2 0:0.5 7: x:1 :2 3:abc", "1", "2 1:3e-1 4:2.5", "0 4:1", "x 1:1",
         "3 0:1e-12 2:4 2:-4", "  5 3:-1.25 1:2"]
N = 5


def _matrix(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    return parse_sparse_lines(lines, "value", N)


def _dense():
    a = np.zeros((6, N))
    a[0, 0] = 2.0
    a[0, 2] = -2.0
    a[0, 4] = 1.0
    a[2, 1] = 0.3
    a[2, 4] = 2.5
    a[5, 3] = -1.25
    a[5, 1] = 2.0
    return a, [0, 1, 2, 3, 5]


def test_entries_and_rows(spark):
    m = _matrix(spark)
    a, rows = _dense()
    got = {(r["i"], r["j"]): r["v"] for r in m.entries.collect()}
    want = {(i, j): a[i, j] for i in range(6) for j in range(N) if a[i, j] != 0}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert sorted(r["i"] for r in m.rows.collect()) == rows


def test_summary_sums_products(spark):
    m = _matrix(spark)
    a, rows = _dense()
    s = M.summary(m).first()
    assert (s["rows"], s["cols"], s["entries"]) == (5, N, 7)
    assert s["total"] == pytest.approx(a.sum())
    rs = {r["i"]: (r["total"], r["entries"]) for r in M.row_sums(m).collect()}
    assert rs[1] == (0.0, 0) and rs[3] == (0.0, 0) and rs[0][0] == pytest.approx(1.0)
    cs = {r["j"]: r["total"] for r in M.column_sums(m).collect()}
    assert [cs[j] for j in range(N)] == pytest.approx(a.sum(axis=0).tolist())
    x = spark.createDataFrame([(j, 1.0 / (j + 1)) for j in range(N)], "j int, x double")
    y = {r["i"]: r["y"] for r in M.matvec(m, x).collect()}
    want = a @ np.array([1.0 / (j + 1) for j in range(N)])
    assert all(y[i] == pytest.approx(want[i]) for i in rows)
    g = {(r["j1"], r["j2"]): r["v"] for r in M.gram(m).collect()}
    ata = a.T @ a
    assert all(g.get((p, q), 0.0) == pytest.approx(ata[p, q]) for p in range(N) for q in range(N))
    assert all(g[(p, q)] == pytest.approx(g[(q, p)]) for p, q in g)


def test_elementwise(spark):
    left = parse_sparse_lines(spark.createDataFrame([("0 0:1 1:2",), ("1 2:3",)], "value string"), "value", 3)
    right = parse_sparse_lines(spark.createDataFrame([("0 0:4 2:5",), ("1 2:-3",)], "value string"), "value", 3)
    prod = {(r["i"], r["j"]): r["v"] for r in M.hadamard(left, right).collect()}
    assert prod == {(0, 0): 4.0, (1, 2): -9.0}
    total = {(r["i"], r["j"]): r["v"] for r in M.add(left, right).collect()}
    assert total == {(0, 0): 5.0, (0, 1): 2.0, (0, 2): 5.0}
    with pytest.raises(ValueError):
        M.add(left, parse_sparse_lines(spark.createDataFrame([("0 0:1",)], "value string"), "value", 4))


def test_row_dot_only_chosen_present_rows(spark):
    m = _matrix(spark)
    x = spark.createDataFrame([(j, 1.0) for j in range(N)], "j int, x double")
    chosen = spark.createDataFrame([(0,), (3,), (99,)], "i long")
    got = {r["i"]: r["dot"] for r in M.row_dot(m, x, chosen).collect()}
    assert got == {0: pytest.approx(1.0), 3: 0.0}


def test_rows_led_by_tabs_and_spaces(spark):
    lines = spark.createDataFrame([("\t7 1:2.0\t3:1 ",), (" \t8",)], "value string")
    m = parse_sparse_lines(lines, "value", N)
    assert sorted(r["i"] for r in m.rows.collect()) == [7, 8]
    assert sorted(map(tuple, m.entries.collect())) == [(7, 1, 2.0), (7, 3, 1.0)]


def _python_parse(lines, n_cols=5000):
    """The parsing rules written directly in Python."""
    import re
    num = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    rows, cells = set(), {}
    for line in lines:
        toks = line.split()
        if not toks or not re.fullmatch(r"[+-]?[0-9]+", toks[0]):
            continue
        i = int(toks[0])
        rows.add(i)
        for t in toks[1:]:
            j, sep, v = t.partition(":")
            if sep and re.fullmatch(r"[0-9]+", j) and num.fullmatch(v) and int(j) < n_cols:
                cells[(i, int(j))] = cells.get((i, int(j)), 0.0) + float(v)
    return rows, {k: v for k, v in cells.items() if abs(v) >= 1e-9}


def test_parser_matches_python_rules(spark):
    import os

    import numpy as np
    from support import odd_dir
    odd = [r[0] for r in spark.read.parquet(os.path.join(odd_dir(), "sparse_rows.parquet")).select("value").collect()]
    rng = np.random.default_rng(5)
    # Made-up lines mixing good and malformed tokens.
    junk = ["7:", "x:1", ":2", "3:abc", "4:1e3", "5:-.5", "6:+2.", "9999:1", "12:1e-12", "12:-1e-12"]
    made = [" ".join([str(int(rng.integers(0, 50)))] + list(rng.choice(junk, 4))) for _ in range(200)]
    lines = odd + made
    m = parse_sparse_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "value", 5000)
    rows, cells = _python_parse(lines)
    assert {r["i"] for r in m.rows.collect()} == rows
    got = {(r["i"], r["j"]): r["v"] for r in m.entries.collect()}
    assert got.keys() == cells.keys()
    assert all(abs(got[k] - cells[k]) <= 1e-9 * max(1.0, abs(cells[k])) for k in cells)
