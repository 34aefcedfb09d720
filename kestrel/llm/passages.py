"""Text quality from the passages that matter most.

A label speaks of a whole text, but what earns it may be one passage. So a text
is a bag of passages: each is encoded by itself, gated attention weighs them,
and the label is learned for their weighted mean. The weights are learned from
the labels of texts alone (Ilse, Tomczak and Welling: Attention-based Deep
Multiple Instance Learning, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import find_words, text_bytes, text_slices

SCORES = "doc_id long, held_out boolean, score double, predicted int, focus long"

#: Kinds of bytes: white space, line end, a-z, A-Z, digits, outside ASCII, punctuation of prose, brackets, other marks.
KINDS = np.full(256, 8)
for _kind, _bytes in enumerate([b" \t\r\v\f", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)),
                                bytes(range(128, 256)), b".,;:?!'\"-", b"()[]{}"]):
    KINDS[list(_bytes)] = _kind
PAIRS, BUCKETS = 81, 128
FEATURES = PAIRS + BUCKETS + 2


def score_quality(docs: DataFrame, labels: DataFrame, held_out, threshold: float = 0.3, examples: int = 2_000,
                  example_passages: int = 32, passage_words: int = 128) -> DataFrame:
    """``doc_id, held_out, score, predicted, focus`` for every row of ``doc_id, text``.

    ``score`` estimates how likely the label ``quality`` is 1, and ``predicted`` is 1 from ``threshold`` on. The model
    is learned from at most ``examples`` texts of each label, picked by a hash among those not ``held_out`` (a
    condition on ``doc_id``), and from ``example_passages`` passages of each, evenly spread; scores see all passages.
    Labels are weighted back to their true shares. ``focus`` is the first word of the passage that weighs most.

    Texts without words, null ones too, get the share of labelled texts that are good, and no focus. If only one label
    occurs, all texts get it; without labels, 0.5. A ``doc_id`` with both labels teaches nothing; of rows that repeat
    an id, the text first in the alphabet does. All rows are scored, repeated or not, with a null id or not.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out).groupBy("doc_id") \
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
    shares = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    picked = [labels.where(F.col("quality") == i).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for i in (0, 1)]
    rows = docs.join(F.broadcast(picked[0].unionByName(picked[1]).select("doc_id", "quality")), "doc_id") \
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text")) \
        .mapInArrow(_example_bags(passage_words, example_passages), "doc_id long, quality int, passages binary").collect()
    share = shares.get(1, 0) / sum(shares.values()) if shares else 0.5
    bags = [(np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES), r["quality"])
            for r in sorted(rows, key=lambda r: r["doc_id"]) if r["passages"]]
    model = None
    if {label for _, label in bags} == {0, 1}:
        label = np.array([y for _, y in bags])
        weight = np.array([shares[0], shares[1]]) / np.bincount(label)
        model = PassageAttention.fit([x for x, _ in bags], label, weight[label])
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text", held_out.alias("held_out")) \
        .mapInArrow(_scorer(sent, share, threshold, passage_words), SCORES)


def encode_passages(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of ``size`` words: their text's row, their first word, and their features.

    The features are what share of the passage each pair of byte kinds makes, its words by hash, the share of words
    that it has had before, and the length of its words.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    if not len(words.row):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros((0, FEATURES), np.float32)
    place = np.arange(len(words.row)) - np.searchsorted(words.row, words.row)
    first = np.flatnonzero(place % size == 0)
    count, row = len(first), words.row[first]
    passage = np.cumsum(place % size == 0) - 1
    length = np.diff(np.append(first, len(passage)))
    # A passage's bytes reach to the next one's, or to the end of the text.
    start = words.start[first]
    end = np.minimum(np.append(start[1:], len(data)), offsets[row + 1])
    kinds, out = KINDS[data], np.zeros((count, FEATURES), np.float32)
    inside = np.repeat(np.arange(count), end - start)
    at = np.arange(len(inside)) + np.repeat(start - np.cumsum(end - start) + end - start, end - start)
    pair = inside * PAIRS + kinds[at] * 9 + kinds[np.minimum(at + 1, len(data) - 1)]
    out[:, :PAIRS] = np.sqrt(np.bincount(pair, minlength=count * PAIRS).reshape(-1, PAIRS) / (end - start)[:, None])
    sign = np.where(words.hash >> np.uint64(63), 1.0, -1.0)
    bucket = passage * BUCKETS + (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    out[:, PAIRS:-2] = np.bincount(bucket, sign, count * BUCKETS).reshape(-1, BUCKETS) / np.sqrt(length)[:, None]
    order = np.lexsort((words.hash, passage))
    again = (np.diff(passage[order]) == 0) & (words.hash[order][1:] == words.hash[order][:-1])
    out[:, -2] = np.bincount(passage[order][1:][again], minlength=count) / length
    out[:, -1] = np.log(np.bincount(passage, words.end - words.start, count) / length)
    return row, place[first], out


def _example_bags(size: int, most: int):
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                part = batch.slice(first, last - first)
                row, _, passages = encode_passages(part.column("text"), size)
                edges, out = np.searchsorted(row, np.arange(len(part) + 1)), []
                for a, b in zip(edges, edges[1:]):
                    some = np.unique(np.linspace(a, b - 1, min(most, b - a)).astype(int)) if b > a else []
                    out.append(passages[some].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("quality").cast(pa.int32()),
                     pa.array(out, pa.binary())], ["doc_id", "quality", "passages"])
    return bags


class PassageAttention:
    """One encoding layer, gated attention over a text's passages, and a logistic output."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    @classmethod
    def fit(cls, bags: list[np.ndarray], label: np.ndarray, weight: np.ndarray, width: int = 24, steps: int = 300,
            rate: float = 0.01, penalty: float = 1e-3, seed: int = 1) -> PassageAttention:
        """Learn from texts, given as their passages, with Adam over all of them at each step."""
        passages, start = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
        draw = np.random.default_rng(seed)
        shape = {"encode": (passages.shape[1], width), "shift": (width,), "tanh": (width, width), "gate": (width, width),
                 "attend": (width,), "out": (width,), "bias": ()}
        weights = {k: draw.normal(size=s) / np.sqrt(s[0]) if s and k != "shift" else np.zeros(s) for k, s in shape.items()}
        model = cls(passages.mean(0), passages.std(0) + 0.01, weights)
        scaled, weight = (passages - model.mean) / model.scale, weight / weight.sum()
        moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shape.items()}
        for step in range(1, steps + 1):
            for k, slope in model._slopes(scaled, start, label, weight).items():
                slope = slope + penalty * weights[k] * (k != "bias")
                m, v = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2
                weights[k] = weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return model

    def _forward(self, scaled: np.ndarray, start: np.ndarray):
        w, length = self.weights, np.diff(np.append(start, len(scaled)))
        code = np.tanh(scaled @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(code @ w["tanh"]), _sigmoid(code @ w["gate"])
        energy = (tanh * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, start), length))
        attention = energy / np.repeat(np.add.reduceat(energy, start), length)
        text = np.add.reduceat(attention[:, None] * code, start)
        return length, code, tanh, gate, attention, text, _sigmoid(text @ w["out"] + w["bias"])

    def _slopes(self, scaled: np.ndarray, start: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        """The gradient of the weighted log loss by each of the weights."""
        w = self.weights
        length, code, tanh, gate, attention, text, score = self._forward(scaled, start)
        error = (score - label) * weight
        by_text = np.repeat(error[:, None] * w["out"], length, 0)
        by_attention = (code * by_text).sum(1)
        by_energy = attention * (by_attention - np.repeat(np.add.reduceat(attention * by_attention, start), length))
        by_tanh = by_energy[:, None] * w["attend"] * gate * (1 - tanh ** 2)
        by_gate = by_energy[:, None] * w["attend"] * tanh * gate * (1 - gate)
        by_code = (attention[:, None] * by_text + by_tanh @ w["tanh"].T + by_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": scaled.T @ by_code, "shift": by_code.sum(0), "tanh": code.T @ by_tanh, "gate": code.T @ by_gate,
                "attend": (tanh * gate).T @ by_energy, "out": text.T @ error, "bias": error.sum()}

    def score(self, passages: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score and each passage's attention; ``start`` has each text's first passage."""
        *_, attention, _, score = self._forward((passages - self.mean) / self.scale, start)
        return score, attention


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _scorer(model, share: float, threshold: float, size: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                part = batch.slice(first, last - first)
                scores, focus = np.full(len(part), share), np.full(len(part), -1)
                if model.value is not None:
                    row, word, passages = encode_passages(part.column("text"), size)
                    some, start = np.unique(row, return_index=True)
                    if len(some):
                        scores[some], attention = model.value.score(passages, start)
                        best = np.lexsort((-attention, row))[start]
                        focus[some] = word[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("held_out"), pa.array(scores),
                     pa.array(scores >= threshold).cast(pa.int32()), pa.array(focus, mask=focus < 0)],
                    ["doc_id", "held_out", "score", "predicted", "focus"])
    return score
