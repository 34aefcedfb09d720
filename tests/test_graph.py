"""Graph operators and the audience expansion against a brute-force NumPy
version on small graphs built here, plus the walk laws on the real log."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from kestrel.operators import graph as G
from kestrel.operators.expansion import ExpansionParams, expand
from kestrel.operators.ranking import ranked_running_totals
from kestrel.plans import audience


def _log(spark, pairs):
    return spark.createDataFrame(pairs, "item_id long, user_id long")


def _dense(pairs):
    triples = [(p[0], p[1], p[2] if len(p) > 2 else 1.0) for p in pairs]
    items = sorted({i for i, _, _ in triples})
    users = sorted({u for _, u, _ in triples})
    verts = [("item", i) for i in items] + [("user", u) for u in users]
    pos = {v: k for k, v in enumerate(verts)}
    a = np.zeros((len(verts), len(verts)))
    for i, u, w in triples:
        a[pos[("item", i)], pos[("user", u)]] += w
        a[pos[("user", u)], pos[("item", i)]] += w
    return verts, pos, a


def brute_expansion(pairs, p: ExpansionParams, users_only=False):
    """Direct transcription of the expansion rules with dense arrays."""
    verts, pos, a = _dense(pairs)
    d = a.sum(axis=1)
    vol, n = d.sum(), len(verts)
    r = np.zeros(n)
    for s in p.seeds:
        if ("item", s) in pos:
            r[pos[("item", s)]] = 1.0
    m = (a / d[None, :] + np.eye(n)) / 2
    for step in range(1, p.steps + 1):
        q = m @ r
        r = np.where(q >= d * p.epsilon, q, 0.0)
        nz = [k for k in range(n) if q[k] != 0]
        s = len(nz)
        if s < p.k:
            continue
        order = sorted(nz, key=lambda k: (-round(q[k] / d[k], 12), verts[k][0], verts[k][1]))
        for j in range(p.k, n):
            size = min(j + 1, s)
            top = order[:size]
            users = sum(1 for k in top if verts[k][0] == "user")
            lam = d[top].sum()
            low = round(q[top[-1]] / d[top[-1]], 12)
            if users >= p.k and p.min_volume <= lam < vol * 5 / 6 and low >= p.min_score:
                if users_only:
                    us = [k for k in top if verts[k][0] == "user"][:p.k]
                    return [(rank + 1, verts[k][1], step) for rank, k in enumerate(us)]
                return [(rank + 1, verts[k][0], verts[k][1], step) for rank, k in enumerate(top[:p.k])]
    return []


def _random_pairs(seed, n_items=12, n_users=40, n_rows=160):
    rng = np.random.default_rng(seed)
    # Made-up interaction pairs; item 1 is hot and some pairs repeat.
    items = np.where(rng.random(n_rows) < 0.3, 1, rng.integers(1, n_items + 1, n_rows))
    users = rng.integers(1, n_users + 1, n_rows)
    return [(int(i), int(u)) for i, u in zip(items, users)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("users_only", [False, True])
def test_expansion_matches_brute_force(spark, tmp_path, seed, users_only):
    pairs = _random_pairs(seed)
    p = ExpansionParams(seeds=(1, 2), k=4, epsilon=0.001, c4=2800, steps=10)
    want = brute_expansion(pairs, p, users_only)
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    got = expand(spark, compact, p, str(tmp_path / f"state{seed}{users_only}"), users_only=users_only)
    if users_only:
        rows = sorted((r["rank"], r["user_id"], r["step"]) for r in got.collect())
    else:
        rows = sorted((r["rank"], r["kind"], r["vertex_id"], r["step"]) for r in got.collect())
    assert rows == want


@pytest.mark.parametrize("seed,k,seeds", [(1, 15, (3,)), (2, 15, (4, 5)), (3, 10, (3,))])
def test_expansion_accepting_after_several_steps(spark, tmp_path, seed, k, seeds):
    pairs = _random_pairs(seed)
    p = ExpansionParams(seeds=seeds, k=k, epsilon=0.001, c4=280000, steps=10)
    want = brute_expansion(pairs, p)
    assert want and want[0][-1] > 1
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    got = expand(spark, compact, p, str(tmp_path / f"multi{seed}"))
    assert sorted((r["rank"], r["kind"], r["vertex_id"], r["step"]) for r in got.collect()) == want


def test_expansion_with_no_accepted_step_is_empty(spark, tmp_path):
    pairs = _random_pairs(5)
    p = ExpansionParams(seeds=(1,), k=1000, epsilon=0.001, c4=2800, steps=3)
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    assert expand(spark, compact, p, str(tmp_path / "none")).count() == 0


def test_expansion_resumes_from_written_steps(spark, tmp_path):
    pairs = _random_pairs(7)
    p = ExpansionParams(seeds=(1, 2), k=4, epsilon=0.001, c4=2800, steps=10)
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    state = str(tmp_path / "resume")
    first = sorted(map(tuple, expand(spark, compact, p, state).collect()))
    # A second run with the same state folder reads the stored result.
    again = sorted(map(tuple, expand(spark, compact, p, state).collect()))
    assert first == again


def test_transition_columns_sum_to_one(spark):
    _, compact = audience._unit_graph(spark, data_dir())
    deg = G.degrees(compact)
    m = G.transition_matrix(G.annotate(compact, deg), deg)
    sums = m.groupBy("col_kind", "col_id").agg(F.sum("value").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_lazy_walk_keeps_mass_and_truncation_never_adds(spark):
    lazy = audience.lazy_walk_propagation(spark, data_dir())
    trunc = audience.truncated_walk_mass(spark, data_dir())
    seeds = audience.seed_vector(spark, data_dir()).count()
    lazy_tot = {r[0]: r[1] for r in lazy.groupBy("step").agg(F.sum("mass")).collect()}
    trunc_tot = {r[0]: r[1] for r in trunc.groupBy("step").agg(F.sum("mass")).collect()}
    for t in (1, 2, 3):
        assert lazy_tot[t] == pytest.approx(seeds, rel=1e-9)
        assert trunc_tot[t] <= (trunc_tot.get(t - 1, seeds)) + 1e-9


def test_walk_count_law(spark):
    walks = audience.walk_count_propagation(spark, data_dir())
    deg = audience.vertex_degrees(spark, data_dir()).select("kind", "vertex_id", "degree")
    tot = {r[0]: r[1] for r in walks.groupBy("step").agg(F.sum("walks")).collect()}
    weighted = {r[0]: r[1] for r in walks.join(deg, ["kind", "vertex_id"])
                .groupBy("step").agg(F.sum(F.col("walks") * F.col("degree"))).collect()}
    for t in range(2, 20):
        assert tot[t] == pytest.approx(weighted[t - 1], rel=1e-9)


def test_ranked_running_totals_equals_single_window(spark):
    rng = np.random.default_rng(0)
    # Many ties on the score so that ranges must split tied runs.
    rows = [(int(k), float(rng.integers(0, 5)), float(rng.random())) for k in range(500)]
    df = spark.createDataFrame(rows, "id long, score double, w double")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranked_running_totals(df, order, {"run": F.col("w")}, parts=7)
    from pyspark.sql import Window
    win = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(win).alias("rank"),
                     F.sum("w").over(win.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    g = {r["id"]: (r["rank"], r["run"]) for r in got.collect()}
    for r in want.collect():
        assert g[r["id"]][0] == r["rank"]
        assert g[r["id"]][1] == pytest.approx(r["run"], rel=1e-12)


def test_ranked_running_totals_on_shuffled_input(spark):
    # Input straight out of an aggregation: its row order may change if recomputed.
    base = spark.range(60000).select((F.col("id") % 20011).alias("id"), (F.col("id") % 7).alias("g"))
    agg = base.groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("w"),
                                 F.max("g").cast("double").alias("score"))
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranked_running_totals(agg, order, {"run": F.col("w")}, parts=8)
    from pyspark.sql import Window
    win = Window.orderBy(*order)
    want = agg.select("id", F.row_number().over(win).alias("rank"),
                      F.sum("w").over(win.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    diff = got.select("id", "rank", "run").exceptAll(want.select("id", "rank", "run"))
    assert diff.count() == 0 and got.count() == 20011


@pytest.mark.parametrize("seed", [11, 12])
def test_weighted_expansion_matches_brute_force(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    # Made-up click weights between 0.1 and 1.0 on random pairs.
    pairs = [(i, u, float(np.round(rng.uniform(0.1, 1.0), 2))) for i, u in _random_pairs(seed)]
    p = ExpansionParams(seeds=(1, 2, 3), k=6, epsilon=0.001, c4=1400, steps=10)
    want = brute_expansion(pairs, p)
    assert want
    log = spark.createDataFrame(pairs, "item_id long, user_id long, clicks double")
    compact = G.compact_edges(G.weighted_edges(log, "clicks"))
    got = expand(spark, compact, p, str(tmp_path / f"w{seed}"))
    assert sorted((r["rank"], r["kind"], r["vertex_id"], r["step"]) for r in got.collect()) == want


def test_transition_matrix_from_matrix_operators(spark):
    from kestrel.operators import matrix as M
    pairs = _random_pairs(4)
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    deg = G.degrees(compact)
    # Number the vertices, then M = (A D^-1 + I) / 2 from the generic operators.
    ids = deg.select("kind", "vertex_id").orderBy("kind", "vertex_id").collect()
    num = spark.createDataFrame([(r[0], r[1], k) for k, r in enumerate(ids)], "kind string, vertex_id long, n long")
    adj = (G.adjacency(compact)
           .join(num.withColumnRenamed("kind", "a_kind").withColumnRenamed("vertex_id", "a_id")
                 .withColumnRenamed("n", "i"), ["a_kind", "a_id"])
           .join(num.withColumnRenamed("kind", "b_kind").withColumnRenamed("vertex_id", "b_id")
                 .withColumnRenamed("n", "j"), ["b_kind", "b_id"])
           .select("i", "j", F.col("weight").alias("v")))
    d = deg.join(num, ["kind", "vertex_id"]).select(F.col("n").alias("i"), F.col("degree").alias("d"))
    walk = M.matmul(adj, M.inverse_diagonal(d))
    both = walk.unionByName(M.identity(spark, len(ids))).groupBy("i", "j").agg(F.sum("v").alias("v"))
    lazy = {(r["i"], r["j"]): r["v"] for r in M.scale(both, 0.5).collect()}
    ref = G.transition_matrix(G.annotate(compact, deg), deg)
    pos = {(r[0], r[1]): k for k, r in enumerate(ids)}
    got = {(pos[(r["row_kind"], r["row_id"])], pos[(r["col_kind"], r["col_id"])]): r["value"] for r in ref.collect()}
    assert got.keys() == lazy.keys()
    assert all(got[k] == pytest.approx(lazy[k], rel=1e-12) for k in got)


def test_results_do_not_depend_on_partitioning(spark, tmp_path):
    pairs = _random_pairs(9)
    p = ExpansionParams(seeds=(1, 2), k=4, epsilon=0.001, c4=2800, steps=10)
    outs = []
    for parts in (1, 5):
        log = _log(spark, pairs).repartition(parts)
        compact = G.compact_edges(G.unit_edges(log))
        outs.append(sorted(map(tuple, expand(spark, compact, p, str(tmp_path / f"p{parts}")).collect())))
    assert outs[0] == outs[1] and outs[0]


def test_bucketed_graph_gives_same_audience_and_prunes(spark, tmp_path):
    pairs = _random_pairs(3)
    p = ExpansionParams(seeds=(1, 2), k=4, epsilon=0.001, c4=2800, steps=10)
    want = brute_expansion(pairs, p)
    compact = G.compact_edges(G.unit_edges(_log(spark, pairs)))
    got = expand(spark, compact, p, str(tmp_path / "bucketed"), buckets=8)
    assert sorted((r["rank"], r["kind"], r["vertex_id"], r["step"]) for r in got.collect()) == want
    graph, deg = G.materialize(spark, compact, str(tmp_path / "g"), 8)
    step = G.lazy_step(G.seed_vector(deg, [1, 2]), graph, 2)
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
