"""Toxicity by the nearest labelled examples.

A text is compared with a bounded set of labelled texts by TF-IDF cosine over
all their words; words that tell the labels apart weigh more. The examples lie
in an inverted index that holds, for each common word, the largest weight in
each block of examples. A block whose largest weights can't reach the nearest
examples found so far is skipped, so the nearest ones are exact. Their votes,
weighted by closeness, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import ALPHANUMERIC, LOWER, find_words, text_bytes, text_slices

BLOCK = 16  # examples that share a bound
SCORES = "doc_id long, held_out boolean, score double, predicted int, evidence array<long>"


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out, examples: int = 4_000, nearest: int = 25) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every row of ``doc_id, text``.

    ``score`` estimates how likely the label ``toxic`` is 1. It is learned from at most ``examples`` texts of each
    label, picked by a hash among those not ``held_out`` (a condition on ``doc_id``), and its votes are weighted
    back to the labels' true shares. Words weigh by their count in the text, their rarity in all texts, and the
    G-statistic of how they differ between the labels. A text without any word of the examples, also a null or empty
    one, gets the share of labelled texts that are toxic. Without labels every score is 0. Rows that repeat are
    scored each; an id with both labels counts as toxic.
    The column ``evidence`` names up to ``nearest`` nearest examples.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out).select("doc_id", "toxic")
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = None
    for toxic in (0, 1):
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        picked = some if picked is None else picked.unionByName(some)
    rows = docs.join(F.broadcast(picked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))), "doc_id") \
        .mapInArrow(_example_words, "doc_id long, toxic int, words binary").toArrow()
    index = ExampleIndex(sorted(zip(*(c.to_pylist() for c in rows.columns))), shares)
    words = spark.sparkContext.broadcast(index.words)
    found = docs.mapInArrow(_document_counts(words), "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(index.words) + 1, np.int64)
    counts[found["word"].to_numpy() + 1] = found["n"].to_numpy()
    index.weigh(counts[1:], counts[0])
    model = spark.sparkContext.broadcast(index)
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(_scorer(model, nearest), SCORES)


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch, "text"):
            part = batch.slice(first, last - first)
            data, offsets = text_bytes(part.column("text"))
            words = find_words(LOWER[data], offsets, ALPHANUMERIC)
            edges = np.searchsorted(words.row, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("toxic").cast(pa.int32()),
                 pa.array([words.hash[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                ["doc_id", "toxic", "words"])


def _terms(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The known words of each text: rows, word numbers and how often each stands there."""
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    if not len(known):
        return (np.empty(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    found = known[at] == words.hash
    key, n = np.unique(words.row[found] * len(known) + at[found], return_counts=True)
    return key // len(known), key % len(known), n


def _document_counts(words):
    """In how many texts of the task each known word stands; -1 counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts = words.value, 0
        sums = np.zeros(len(known), np.int64)
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                sums += np.bincount(_terms(batch.column("text")[first:last], known)[1], minlength=len(known))
                texts += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known)), pa.int32()),
                                          pa.array(np.append(texts, sums))], ["word", "n"])
    return count


class ExampleIndex:
    """Labelled examples by word. Its lists have an entry for each different word of each example, so they number words
    and examples in 32 bits."""

    def __init__(self, rows: list[tuple[int, int, bytes]], shares: dict[int, int]):
        counted = [np.unique(np.frombuffer(w, np.uint64), return_counts=True) for _, _, w in rows]
        self.doc_id, self.toxic = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        texts = np.bincount(self.toxic, minlength=2)
        # A vote of a label counts as much as the labelled texts that each of its examples stands for.
        self.vote = np.array([shares.get(t, 0) for t in (0, 1)]) / np.maximum(1, texts)
        self.share = shares.get(1, 0) / max(1, sum(shares.values()))
        every = np.concatenate([np.empty(0, np.uint64), *(w for w, _ in counted)])
        self.times = np.concatenate([np.empty(0, np.int32), *(n for _, n in counted)], dtype=np.int32)
        self.example = np.repeat(np.arange(len(rows), dtype=np.int32), [len(w) for w, _ in counted])
        del counted
        self.words, word = np.unique(every, return_inverse=True)
        self.word = word.astype(np.int32)
        del every, word
        by_label = np.stack([np.bincount(self.word[self.toxic[self.example] == t], minlength=len(self.words))
                             for t in (0, 1)])
        self.telling = 1 + _g_statistic(by_label, texts)

    def weigh(self, texts: np.ndarray, total: int) -> None:
        """Set the weights by the words' counts over all texts."""
        self.value = (np.log((total + 1) / (texts + 1)) + 1) * self.telling
        weight = (1 + np.log(self.times)) * self.value[self.word]
        weight /= np.sqrt(np.bincount(self.example, weight ** 2, len(self.doc_id)))[self.example]
        # Examples that share their heaviest word lie side by side, so that a block's bound is close to its cosines.
        most = np.zeros(len(self.doc_id))
        np.maximum.at(most, self.example, weight)
        heavy = np.flatnonzero(weight == most[self.example])
        heavy = heavy[np.diff(self.example[heavy], prepend=-1) > 0]
        main = np.full(len(self.doc_id), -1)
        main[self.example[heavy]] = self.word[heavy]
        place = np.argsort(main, kind="stable")
        self.doc_id, self.toxic = self.doc_id[place], self.toxic[place]
        self.example = np.argsort(place).astype(np.int32)[self.example]
        order = np.argsort(self.word, kind="stable")
        self.word, self.example, self.weight = self.word[order], self.example[order], weight[order]
        del self.times, self.telling, weight, order
        self.start = np.searchsorted(self.word, np.arange(len(self.words) + 1))
        # Words of many examples lie in blocks of examples, each with the largest weight in it.
        common = np.diff(self.start) * 16 > len(self.doc_id)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.blocks = np.zeros((-(-len(self.doc_id) // BLOCK), int(common.sum()), BLOCK))
        own = common[self.word]
        block, place = np.divmod(self.example[own], BLOCK)
        self.blocks[block, self.column[self.word[own]], place] = self.weight[own]
        self.highest = np.ascontiguousarray(self.blocks.max(2, initial=0).T)

    def nearest(self, row: np.ndarray, word: np.ndarray, weight: np.ndarray, texts: int,
                count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest examples of each of ``texts`` texts and their cosines, nearest first, ties by their
        place; -1 where a text has fewer. Entries are a text's row, a word and its weight in the text, whose weights
        have length 1.

        The lists of rare words are summed first. With the common words' largest weights they bound the cosines in
        each block. The blocks of the highest bounds set a floor for the nearest, and blocks below it are skipped."""
        blocks, column = len(self.blocks), self.column[word]
        size, common = blocks * BLOCK, column >= 0
        dense = np.zeros((texts, len(self.highest)))
        dense[row[common], column[common]] = weight[common]
        row, word, weight = row[~common], word[~common], weight[~common]
        postings = self.start[word + 1] - self.start[word]
        of = np.repeat(np.arange(len(word)), postings)
        at = np.arange(len(of)) + (self.start[word] - np.cumsum(postings) + postings)[of]
        cosine = np.bincount(row[of] * size + self.example[at], weight[of] * self.weight[at], texts * size)
        cosine = cosine.astype(float, copy=False).reshape(texts, blocks, BLOCK)  # empty counts are whole
        bound = cosine.max(2, initial=0) + dense @ self.highest + 1e-9
        first = np.zeros(bound.shape, bool)
        best = min(blocks, -(-2 * count // BLOCK))
        np.put_along_axis(first, np.argpartition(-bound, best - 1, 1)[:, :best], True, 1)
        self._add_common(cosine, dense, first)
        seen = cosine[first].reshape(texts, -1)
        floor = np.partition(seen, -count, 1)[:, -count] if seen.shape[1] >= count else np.zeros(texts)
        rest = ~first & (bound >= floor[:, None])
        self._add_common(cosine, dense, rest)
        # One number holds a cosine, in steps of 2 ** -40, and the example's place: the order of both at once.
        text, block = np.nonzero(first | rest)
        steps = np.rint(cosine[text, block] * 2 ** 40).astype(np.int64)
        place = block[:, None] * BLOCK + np.arange(BLOCK)
        held = np.bincount(text, minlength=texts)
        keys = np.zeros((texts, max(held.max(), -(-count // BLOCK)), BLOCK), np.int64)
        keys[text, np.arange(len(text)) - (np.cumsum(held) - held)[text]] = \
            np.where(steps > 0, (steps << 22) + (1 << 22) - 1 - place, 0)
        keys = keys.reshape(texts, -1)
        keys = -np.sort(-np.partition(keys, -count, 1)[:, -count:], 1)
        return np.where(keys > 0, (1 << 22) - 1 - (keys & ((1 << 22) - 1)), -1), (keys >> 22) / 2 ** 40

    def _add_common(self, cosine: np.ndarray, dense: np.ndarray, chosen: np.ndarray) -> None:
        """Add what common words give in the ``chosen`` blocks of each text."""
        for block in np.flatnonzero(chosen.any(0)):
            texts = np.flatnonzero(chosen[:, block])
            cosine[texts, block] += dense[texts] @ self.blocks[block]


def _g_statistic(by_label: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How surely the share of texts with a word differs between the labels."""
    cells = np.concatenate([by_label, texts[:, None] - by_label])
    total = max(1, texts.sum())
    expected = np.concatenate([texts[:, None] * by_label.sum(0), texts[:, None] * (total - by_label.sum(0))]) / total
    return 2 * (cells * np.log(np.where(cells > 0, cells / np.maximum(expected, 1e-12), 1))).sum(0)


def _scorer(model, nearest: int, together: int = 128):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ExampleIndex = model.value
        prior = 0.5 * index.vote.min()  # what no example speaks of is left to the labels' shares
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                part = batch.slice(first, last - first)
                row, word, times = _terms(part.column("text"), index.words)
                weight = (1 + np.log(times)) * index.value[word]
                scores, evidence = np.full(len(part), index.share), [[] for _ in range(len(part))]
                weight /= np.sqrt(np.bincount(row, weight ** 2, len(part)))[row]
                some = np.unique(row)
                for i in range(0, len(some), together):
                    rows = some[i:i + together]
                    own = slice(*np.searchsorted(row, [rows[0], rows[-1] + 1]))
                    near, cosine = index.nearest(np.searchsorted(rows, row[own]), word[own], weight[own], len(rows), nearest)
                    votes = cosine ** 2 * index.vote[index.toxic[near]]
                    scores[rows] = ((votes * index.toxic[near]).sum(1) + prior * index.share) \
                        / np.maximum(votes.sum(1) + prior, 1e-12)
                    for r, of in zip(rows, near):
                        evidence[r] = index.doc_id[of[of >= 0]].tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("held_out"), pa.array(scores),
                     pa.array(scores >= 0.5).cast(pa.int32()), pa.array(evidence, pa.list_(pa.int64()))],
                    ["doc_id", "held_out", "score", "predicted", "evidence"])
    return score
