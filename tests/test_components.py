"""Connected components against a plain union-find."""

import random

import pyarrow.parquet as pq

from kestrel.operators.components import connected_components
from kestrel.plans.edges import edge_list_components, parse_edges
from kestrel.sources.export import audit_partitions

from support import data_dir


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def test_chains_stars_and_loops(spark):
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 200)] + [(999, i) for i in range(1000, 1100)] + [(5, 5), (7, 8), (8, 7)]
    edges += [(pick.randrange(2000, 2300), pick.randrange(2000, 2300)) for _ in range(200)]
    got = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long")).collect()
    assert {r["vertex"]: r["component"] for r in got} == union_find(edges) and len(got) == len(union_find(edges))


def test_edge_lines(spark):
    lines = [("pair", "1 2"), ("pair", "1 2 3"), ("weighted", "3 4 0.5"), ("weighted", "3 4 0.0"), ("log", "1,5,a,b"),
             ("log", "0,5,x"), ("pair", "# 1 2"), ("pair", ""), ("log", "6,7")]
    got = parse_edges(spark.createDataFrame(lines, "layout string, value string")).collect()
    assert sorted(map(tuple, got)) == [(0, 4, 1.0), (1, 2, 1.0), (3, 4, 0.5)]


def test_edge_list_components(spark):
    folder = data_dir()
    edges = [tuple(r) for r in parse_edges(spark.read.parquet(f"{folder}/edge_lines.parquet")).select("a", "b").collect()]
    assert 0.9 * pq.read_metadata(f"{folder}/edge_lines.parquet").num_rows < len(edges)
    part, expected = union_find(edges), {}
    for x, c in part.items():
        n = expected.setdefault(c, [0, 0, 0])
        n[0] += 1
        n[2] += x < 36
    for a, _ in edges:
        expected[part[a]][1] += 1
    assert {r[0]: list(r[1:]) for r in edge_list_components(spark, folder).collect()} == expected


def test_audit_lists_a_folder_without_data(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string").write.partitionBy("k").parquet(f"{tmp_path}/t")
    (tmp_path / "t" / "k=2" / "_temporary").mkdir(parents=True)
    rows = audit_partitions(spark, f"{tmp_path}/t", "k", "v string, k int").collect()
    assert {(r["k"], r["rows"], r["files"], r["unfinished"]) for r in rows} == {(1, 1, 1, False), (None, 1, 1, False), (2, 0, 0, True)}
