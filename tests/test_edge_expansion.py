"""The expansion over a general graph, against plain Python on the same lines."""

from collections import defaultdict

import pytest

from support import data_dir
from kestrel.operators.expansion import ExpansionParams, expand
from kestrel.plans.edges import EXPANSION, edge_list_expansion, parse_edges
from kestrel.sources.tables import read_table


def plain_expansion(edges, p: ExpansionParams, first_user: int):
    near = defaultdict(lambda: defaultdict(float))
    for a, b, w in edges:
        near[a][b] += w
        near[b][a] += w
    degree = {v: sum(x.values()) for v, x in near.items()}
    mass = {v: 1.0 for v in p.seeds if v in degree}
    for step in range(1, p.steps + 1):
        q = defaultdict(float)
        for v, m in mass.items():
            q[v] += m / 2
            for x, w in near[v].items():
                q[x] += w * m / degree[v] / 2
        order = sorted(q, key=lambda v: (-round(q[v] / degree[v], 12), v))
        volume = users = 0
        for i, v in enumerate(order, 1):
            volume, users = volume + degree[v], users + (v >= first_user)
            if (i > p.k or i == p.k == len(order)) and users >= p.k and round(q[v] / degree[v], 12) >= p.min_score \
                    and p.min_volume <= volume < sum(degree.values()) * 5 / 6:
                return [(j, u, q[u] / degree[u], degree[u], step) for j, u in enumerate(order[:p.k], 1)]
        mass = {v: m for v, m in q.items() if m >= degree[v] * p.epsilon}
    return []


def same(got, expected):
    assert [(r["rank"], r["vertex_id"], r["step"]) for r in got] == [(j, v, step) for j, v, _, _, step in expected]
    for r, (_, _, score, degree, _) in zip(got, expected):
        assert r["score"] == pytest.approx(score, rel=1e-9) and r["degree"] == pytest.approx(degree, rel=1e-9)


def test_small_graph_with_a_loop(spark, tmp_path):
    edges = [(0, 1, 1.0), (1, 1, 0.5), (1, 2, 1.0), (0, 3, 2.0), (3, 4, 1.0), (4, 5, 1.0), (5, 6, 1.0), (6, 7, 3.0),
             (7, 8, 1.0), (2, 3, 0.25), (0, 1, 1.0), (8, 9, 4.0)]
    p = ExpansionParams(seeds=(0,), k=3, epsilon=0.0001, c4=4000, steps=10)
    expected = plain_expansion(edges, p, 1)
    assert len(expected) == 3
    got = expand(spark, spark.createDataFrame(edges, "a long, b long, w double"), p, str(tmp_path), first_user=1)
    same(got.orderBy("rank").collect(), expected)


def test_edge_lines_of_all_layouts(spark):
    edges = parse_edges(read_table(spark, data_dir(), "edge_lines")).collect()
    got = edge_list_expansion(spark, data_dir())
    assert got.columns == ["rank", "vertex_id", "score", "degree", "step"]
    same(got.orderBy("rank").collect(), plain_expansion(edges, EXPANSION, 37))
