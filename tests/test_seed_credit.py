"""Seed credits against a plain walk of each seed, at an audience that needs several steps."""

from collections import defaultdict

import pytest

from kestrel.operators.expansion import ExpansionParams, expand, seed_credit
from kestrel.plans.audience import audience_seed_credit, audience_users_only
from support import data_dir


def plain_credit(edges, p, step):
    near = defaultdict(lambda: defaultdict(float))
    for i, u, w in edges:
        near["item", i]["user", u] += w
        near["user", u]["item", i] += w
    degree = {v: sum(x.values()) for v, x in near.items()}
    mass = {s: {("item", s): 1.0} for s in p.seeds if ("item", s) in degree}
    for t in range(step):
        q = {s: defaultdict(float) for s in mass}
        for s, own in mass.items():
            for v, m in own.items():
                q[s][v] += m / 2
                for x, w in near[v].items():
                    q[s][x] += w * m / degree[v] / 2
        kept = {v for v in degree if t == step - 1 or sum(x.get(v, 0) for x in q.values()) >= degree[v] * p.epsilon}
        mass = {s: {v: m for v, m in x.items() if v in kept} for s, x in q.items()}
    return mass, degree


def test_equals_a_plain_walk_of_each_seed(spark, tmp_path):
    edges = [(1, 1, 1.0), (1, 2, 2.0), (2, 2, 1.0), (3, 2, 1.0), (3, 3, 1.0), (4, 3, 1.0), (4, 4, 1.0), (5, 4, 1.0), (5, 5, 3.0),
             (6, 5, 1.0), (6, 6, 9.0), (7, 6, 9.0), (7, 7, 9.0)]
    p = ExpansionParams(seeds=(1, 3, 99), k=4, epsilon=0.02, c4=4000, steps=12)
    compact = spark.createDataFrame(edges, "item_id long, user_id long, w double")
    users = {r["user_id"]: r for r in expand(spark, compact, p, f"{tmp_path}/s", users_only=True).collect()}
    step = next(iter(users.values()))["step"]
    assert step > 1
    mass, degree = plain_credit(edges, p, step)
    got = {r["item_id"]: r for r in seed_credit(spark, compact, p, f"{tmp_path}/s").collect()}
    credit = {s: {u: mass[s].get(("user", u), 0.0) for u in users} for s in mass}
    total = sum(sum(c.values()) for c in credit.values())
    assert set(got) == {1, 3}
    for s, r in got.items():
        led = sum(max(credit, key=lambda x: (round(credit[x][u], 12), -x)) == s for u in users)
        assert r["mass"] == pytest.approx(sum(credit[s].values())) and r["share"] == pytest.approx(r["mass"] / total)
        assert (r["degree"], r["users_reached"], r["users_led"]) == (degree["item", s], sum(c > 0 for c in credit[s].values()), led)


def test_credits_add_up_to_the_audience(spark):
    rows, users = audience_seed_credit(spark, data_dir()).collect(), audience_users_only(spark, data_dir()).collect()
    assert sum(r["mass"] for r in rows) == pytest.approx(sum(u["score"] * u["degree"] for u in users))
    assert sum(r["users_led"] for r in rows) == len(users) and sum(r["share"] for r in rows) == pytest.approx(1)
