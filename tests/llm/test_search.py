"""Ranked search against a plain version that scores every document for every query."""

import collections
import math
import random
import re

import numpy as np
import pytest

from kestrel.llm.search import Best, Postings, rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, count):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(w for _, c in counted for w in c)
    out = set()
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= {*terms(text)}
    for item, words in wanted.items():
        scores = []
        for i, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:count], 1)}
    return out


@pytest.mark.parametrize("block_terms", [1 << 18, 40])
def test_ranks_match_brute_force(spark, odd_documents, block_terms):
    pick = random.Random(4)
    words = [f"W{i}" for i in range(40)] + ["été", "ÉTÉ", "x_y", "a1"]
    text = lambda most: " ".join(words[min(int(pick.expovariate(0.12)), 43)] for _ in range(pick.randint(0, most)))
    made = [(i, text(60)) for i in range(100, 1500)]
    docs = odd_documents.select("text", "doc_id", "id").unionByName(
        spark.createDataFrame(made, "doc_id long, text string"), allowMissingColumns=True)
    items = [(f"i{i}", text(12)) for i in range(30)] + [(None, "w1 w2"), ("i1", "w30"), ("none", None), ("other", "zzz"),
                                                        ("long", "one word")]
    got = rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), 20, block_terms).collect()
    assert len({(r["item_id"], r["rank"]) for r in got}) == len(got)
    assert {tuple(r) for r in got} == ranked([(r["doc_id"], r["text"]) for r in docs.collect()], items, 20)


def test_skipping_changes_no_result():
    """Many small blocks, long and short lists, and ties, so that every way to skip is taken."""
    draw = np.random.default_rng(3)
    docs, doc_terms = 3000, 60
    has = draw.random((docs, doc_terms)) < np.linspace(0.01, 0.6, doc_terms)
    value = has * draw.integers(1, 9, (docs, doc_terms)) * (1 + (np.arange(docs) < 100))[:, None]
    doc, term = np.nonzero(has)
    lists, ids = Postings(doc, term, value[doc, term], docs, doc_terms, block=16), draw.permutation(docs)
    for _ in range(50):
        wanted = np.sort(draw.choice(doc_terms, draw.integers(1, 12), replace=False))
        best = Best(10)
        lists.search(wanted, ids, best, window=4)
        scores = value[:, wanted].sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if scores[i]][:10]
        assert best.doc_id.tolist() == ids[order].tolist() and best.score.tolist() == scores[order].tolist()


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c}, text string") for c in ("doc_id long", "item_id string"))
    some = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert rank_documents(docs, items).collect() == [] and rank_documents(docs, some).collect() == []
