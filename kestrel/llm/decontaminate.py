"""Benchmark passages in training texts, found through an FM-index of each shard.

A shard is a few megabytes of texts. Its words are indexed, the windows of the
benchmark are searched backwards through wavelet-matrix ranks, and sampled
suffix positions tell where they stand. A window can only occur in a run of
benchmark words that is as long, so the index leaves the other words out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kestrel.llm.words import ALPHANUMERIC, LOWER, find_words, text_bytes, text_slices

COLUMN = "leaks"
LEAKS = "n_words long, n_hit long, item_ids array<long>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000,
               remove: bool = False) -> DataFrame:
    """``docs`` with a struct column ``leaks``, which replaces one of that name: the text's words, those inside an
    occurrence of a window, and the items with one.

    Words are runs of digits and letters, A-Z in lower case. A window is ``window`` consecutive words of an item,
    or a shorter item's all. ``remove`` takes the hit passages out of ``text``. Null and empty texts have no words;
    items without words match nothing; rows that repeat an ``item_id`` are one item, and an item without an id is
    searched but not listed. The benchmark is broadcast in blocks of about ``block_words``; each block takes
    a pass over the texts.
    """
    spark = docs.sparkSession
    docs = docs.drop(COLUMN)
    schema = T.StructType([*docs.schema.fields, T.StructField(COLUMN, T.StructType.fromDDL(
        LEAKS + ", hits binary"))])
    items, size, blocks = [], 0, []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        size += len(row["text"] or "") // 4
        if size >= block_words:
            blocks.append(items)
            items, size = [], 0
    found = docs
    for i, block in enumerate(blocks := [*blocks, items]):
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(phrases(block, window)), i > 0,
                                         remove and i == len(blocks) - 1), schema)
    return found.withColumn(COLUMN, found[COLUMN].dropFields("hits"))


def phrases(items: list[tuple[int | None, str | None]], window: int) -> tuple:
    """The items' words in order of hash, and by length the distinct windows as word numbers and their items."""
    data, offsets = text_bytes(pa.array([t for _, t in items], pa.string()))
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    known, code = np.unique(words.hash, return_inverse=True)
    by_length: dict[int, tuple[list, list]] = {}
    for i, (item, _) in enumerate(items):
        own = code[slice(*np.searchsorted(words.row, [i, i + 1]))]
        length = min(window, len(own))
        if length:
            at, of = by_length.setdefault(length, ([], []))
            at += [own[k:k + length] for k in range(len(own) - length + 1)]
            of += [item] * (len(own) - length + 1)
    return known, {k: (np.array(w), of) for k, (w, of) in by_length.items()}


class WaveletMatrix:
    """Ranks of numbers below ``2 ** bits`` in a sequence, bit by bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (values >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
            self.levels.append((shift, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value stands before ``end``."""
        begin = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (value >> shift) & 1 == 1
            begin, end = (np.where(one, zeros + ones[x], x - ones[x]) for x in (begin, end))
        return end - begin

    def value(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for shift, ones, zeros in self.levels:
            one = ones[at + 1] - ones[at]
            out |= one.astype(out.dtype) << shift
            at = np.where(one == 1, zeros + ones[at], at - ones[at])
        return out


class FMIndex:
    """Finds phrases in a text of word numbers from 1 on, in which 0 stands between parts."""

    def __init__(self, text: np.ndarray, words: int, sample: int = 8):
        n = len(text)
        rank = np.where(text == 0, np.cumsum(text == 0), n + text)  # each 0 is another, so that order ends there
        rank, size = np.unique(rank, return_inverse=True)[1], 1
        while rank.max() < n - 1:
            following = np.concatenate([rank[size:], np.full(min(size, n), -1)])[:n]
            rank = np.unique(rank * (n + 1) + following + 1, return_inverse=True)[1]
            size *= 2
        suffixes = np.argsort(rank)
        self.before = WaveletMatrix(text[suffixes - 1], max(1, int(words).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words + 1))])
        # A part's first word is always sampled, so no walk back leaves its part.
        kept = (suffixes % sample == 0) | (text[suffixes - 1] == 0)
        self.sampled, self.position = np.concatenate([[0], np.cumsum(kept)]), suffixes[kept]

    def search(self, phrases_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the phrase's row and the position in the text."""
        which = np.arange(len(phrases_))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.first[-1])
        for word in phrases_.T[::-1]:
            word = word[which]
            low, high = (self.first[word] + self.before.rank(word, x) for x in (low, high))
            left = low < high
            which, low, high = which[left], low[left], high[left]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        out, open_, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(open_):
            known = self.sampled[row + 1] > self.sampled[row]
            out[open_[known]] = self.position[self.sampled[row[known]]] + steps
            open_, row, steps = open_[~known], row[~known], steps + 1
            word = self.before.value(row)
            row = self.first[word] + self.before.rank(word, row)
        return out


def shard_hits(hashes: np.ndarray, rows: np.ndarray, known: np.ndarray, windows: dict) -> tuple[np.ndarray, set]:
    """Which of a shard's words lie in an occurrence, and the (row, item) pairs with one."""
    hit, pairs = np.zeros(len(hashes), bool), set()
    if not len(known) or not len(hashes):
        return hit, pairs
    code = np.searchsorted(known, hashes)
    code = np.where(known[np.minimum(code, len(known) - 1)] == hashes, code + 1, 0)
    ends = np.ones(len(code) + 1, bool)  # where a run of benchmark words can't go on
    ends[1:-1] = (rows[1:] != rows[:-1]) | (code[1:] == 0) | (code[:-1] == 0)
    start = np.flatnonzero(ends)
    length = np.diff(start)
    good = (length >= min(windows)) & (code[start[:-1]] > 0)
    start, length = start[:-1][good], length[good]
    if not len(start):
        return hit, pairs
    to = np.cumsum(length + 1) - length  # in the text, each run follows a 0
    text, origin = np.zeros(int(to[-1] + length[-1]) + 1, np.int64), None
    inner = np.repeat(to - np.cumsum(length) + length, length) + np.arange(length.sum())
    origin = np.zeros(len(text), np.int64)
    origin[inner] = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    text[inner] = code[origin[inner]]
    index = FMIndex(text, len(known))
    for size, (phrases_, items) in windows.items():
        which, position = index.search(phrases_ + 1)
        at = origin[position]
        edges = np.bincount(at, minlength=len(hit) + 1) - np.bincount(at + size, minlength=len(hit) + 1)
        hit |= np.cumsum(edges)[:-1] > 0
        pairs |= {(r, items[w]) for r, w in set(zip(rows[at].tolist(), which.tolist()))}
    return hit, pairs


def _search(benchmark, again: bool, remove: bool):
    """``again``: the column already holds what earlier blocks found."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, windows = benchmark.value
        leaks = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())),
                           ("hits", pa.binary())])
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                part = batch.slice(first, last - first)
                data, offsets = text_bytes(part.column("text"))
                words = find_words(LOWER[data], offsets, ALPHANUMERIC)
                hit, pairs = shard_hits(words.hash, words.row, known, windows)
                items: list[set] = [set() for _ in range(len(part))]
                for row, item in pairs:
                    items[row].add(item)
                edges = np.searchsorted(words.row, np.arange(len(part) + 1))
                names, columns = part.schema.names, part.columns
                if again:
                    earlier = columns.pop().to_pylist()
                    names = names[:-1]
                    for row, old in enumerate(earlier):
                        items[row] |= set(old["item_ids"])
                        if old["hits"]:
                            hit[edges[row]:edges[row + 1]] |= np.frombuffer(old["hits"], bool)
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[edges])
                found = [dict(n_words=int(b - a), n_hit=int(n), item_ids=sorted(i for i in of if i is not None),
                              hits=hit[a:b].tobytes() if n else None)
                         for a, b, n, of in zip(edges, edges[1:], n_hit, items)]
                if remove and n_hit.any():
                    at = names.index("text")
                    texts = columns[at].to_pylist()
                    for row in np.flatnonzero(n_hit):
                        own = slice(edges[row], edges[row + 1])
                        texts[row] = _without(data[offsets[row]:offsets[row + 1]], hit[own],
                                              words.start[own] - offsets[row], words.end[own] - offsets[row])
                    columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, leaks)], [*names, COLUMN])
    return search


def _without(data: np.ndarray, hit: np.ndarray, start: np.ndarray, end: np.ndarray) -> str:
    """A text without its hit passages; what stands between two hit words goes with them."""
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    keep = np.ones(len(data), bool)
    for a, b in zip(start[np.flatnonzero(edges == 1)], end[np.flatnonzero(edges == -1) - 1]):
        keep[a:b] = False
    return data[keep].tobytes().decode()
