"""The passage classifier: its gradients against differences, its features against a plain count, and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.llm.passages import FEATURES, KINDS, PAIRS, PassageAttention, encode_passages, score_quality


def test_gradients_match_differences():
    draw = np.random.default_rng(2)
    passages, start = draw.normal(size=(9, 5)), np.array([0, 1, 5])
    label, weight = np.array([1, 0, 1]), np.array([0.2, 0.5, 0.3])
    bags = np.split(passages, start[1:])
    model = PassageAttention.fit(bags, label, weight, width=3, steps=2)

    def loss():
        score = model._forward(passages, start)[-1]
        return -(weight * np.where(label == 1, np.log(score), np.log(1 - score))).sum()

    slopes = model._slopes(passages, start, label, weight)
    for name, value in model.weights.items():
        for at in np.ndindex(value.shape):
            losses = []
            for step in (1e-6, -1e-6):
                model.weights[name] = np.array(value)
                model.weights[name][at] += step
                losses.append(loss())
            model.weights[name] = value
            assert abs((losses[0] - losses[1]) / 2e-6 - slopes[name][at]) < 1e-6, name


def test_passage_features_match_a_plain_count():
    texts = [None, "", "one two three  four", " a A 1!\nbé", "x x x y"]
    row, word, got = encode_passages(pa.array(texts), 2)
    assert row.tolist() == [2, 2, 3, 3, 4, 4] and word.tolist() == [0, 2, 0, 2, 0, 2]
    assert got.shape == (6, FEATURES)
    part = b"one two "
    pairs = np.zeros(PAIRS)
    for a, b in zip(part, part[1:] + b"t"):
        pairs[KINDS[a] * 9 + KINDS[b]] += 1 / len(part)
    assert np.allclose(got[0, :PAIRS] ** 2, pairs)
    assert got[:, -2].tolist() == [0, 0, 0, 0, 0.5, 0]
    assert np.allclose(got[0, -1], np.log(3))


def made_texts(count):
    """Invented texts of plain words; in every other one, a passage of symbols and capitals stands somewhere."""
    pick = random.Random(7)
    rows = []
    for i in range(count):
        words = ["".join(pick.choice("aeinrst") for _ in range(pick.randint(2, 8))) for _ in range(pick.randint(300, 700))]
        if i % 2:
            at = pick.randrange(len(words) - 130)
            words[at:at + 130] = [w.upper() + "$$" for w in words[at:at + 130]]
        rows.append((i, " ".join(words), 1 - i % 2))
    return rows


def test_held_out_accuracy_and_focus(spark):
    rows = made_texts(400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.select("doc_id", F.col("score").alias("quality"), F.lit(0).alias("toxic"))
    got = score_quality(docs, labels, F.col("doc_id") % 5 == 0, threshold=0.5, passage_words=64).collect()
    held = [r for r in got if r["held_out"]]
    assert len(held) == 80 and sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in held) >= 76
    bad = [r for r in held if r["doc_id"] % 2]
    hits = sum("$$" in " ".join(rows[r["doc_id"]][1].split()[r["focus"]:r["focus"] + 64]) for r in bad)
    assert hits >= 0.9 * len(bad)


def test_odd_rows_and_labels(spark, odd_documents):
    none = F.col("doc_id") < 0
    labels = spark.createDataFrame([(7, 1), (7, 0), (5, 1), (6, 1), (10, 0), (10, 0), (11, None), (None, 1)],
                                   "doc_id long, quality int")
    got = score_quality(odd_documents, labels, none).collect()
    assert len(got) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in got)
    assert {r["score"] for r in got if r["doc_id"] in (0, 1, 2)} == {2 / 3}
    assert all((r["focus"] is None) == (r["doc_id"] in (0, 1, 2)) for r in got)
    assert {r["score"] for r in score_quality(odd_documents, labels.where("quality = 1"), none).collect()} == {1.0}
    assert {r["score"] for r in score_quality(odd_documents, labels.limit(0), none).collect()} == {0.5}
    assert score_quality(odd_documents.limit(0), labels, none).collect() == []
