"""Long lists in parts: every value once, in order, however large a key."""

import random

from pyspark.sql import functions as F

from kestrel.operators.ranking import positions_in_groups
from kestrel.operators.relational import lists_in_parts


def made_rows():
    pick = random.Random(6)
    rows = [("hot", i) for i in range(5000)] + [(pick.choice("abc"), 10_000 + i) for i in range(900)] + [("one", 1), (None, 2), (None, 3)]
    pick.shuffle(rows)
    return rows


def test_positions_across_ranges(spark):
    rows = made_rows()
    got = positions_in_groups(spark.createDataFrame(rows, "k string, v long").repartition(7), "k", [F.desc("v")]).collect()
    expected = {(k, v, sum(1 for a, b in rows if a == k and b >= v)) for k, v in rows if k != "hot"}
    expected |= {("hot", v, 5000 - v) for v in range(5000)}
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


def test_parts_have_their_size_and_order(spark):
    rows = made_rows()
    got = lists_in_parts(spark.createDataFrame(rows, "k string, v long"), "k", "v", [F.asc("v")], 300).collect()
    for key in {k for k, _ in rows}:
        parts = sorted((r["part"], r["values"]) for r in got if r["k"] == key)
        assert [p for p, _ in parts] == list(range(1, len(parts) + 1))
        assert all(len(v) == 300 for _, v in parts[:-1]) and 0 < len(parts[-1][1]) <= 300
        assert [x for _, v in parts for x in v] == sorted(v for k, v in rows if k == key)
