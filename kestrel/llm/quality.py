"""Quality rules: length, symbols, repeated lines and words, and long repeats found by a suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import apart_from
from kestrel.llm.words import Words, find_words, span_hashes, text_bytes, text_slices, window_hashes

COLUMN = "quality"
FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "base_failed": "boolean", "covered_words": "long", "longest_repeat": "long",
          "kept": "boolean"}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def rate_quality(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, repeat_words: int = 10,
                 max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """``docs`` with a struct column ``quality``, which replaces one of that name.

    A text fails the base rules with under ``min_words`` words, or if over ``max_repeat_share`` of them stand in
    three-word windows that it holds twice. Else it is kept unless substrings of ``repeat_words`` or more words
    that it repeats cover over ``max_covered`` of its words, or the longest has over ``max_longest``. Null and
    empty texts have no words and fail. Rows are rated one by one, repeated or not.
    """
    docs = docs.drop(COLUMN)
    schema = T.StructType([*docs.schema.fields, T.StructField(COLUMN, T.StructType.fromDDL(
        ", ".join(f"{k} {v}" for k, v in FIELDS.items())))])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                part = batch.slice(first, last - first)
                data, offsets = text_bytes(part.column("text"))
                got = text_counts(data, offsets, repeat_words)
                n = got["n_words"]
                failed = (n < min_words) | (got["n_repeat_words"] > max_repeat_share * n)
                got["base_failed"] = failed
                got["kept"] = ~failed & (got["covered_words"] <= max_covered * n) & (got["longest_repeat"] <= max_longest)
                column = pa.StructArray.from_arrays([pa.array(got[k]) for k in FIELDS], [*FIELDS])
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, COLUMN])

    return docs.mapInArrow(rate, schema)


def text_counts(data: np.ndarray, offsets: np.ndarray, repeat_words: int) -> dict[str, np.ndarray]:
    """Per text: words, characters in them, symbols, repeated lines, words in repeated windows, and repeats."""
    rows, words = len(offsets) - 1, find_words(data, offsets)
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    covered, longest = repeats(words, rows, repeat_words)
    return {"n_words": np.bincount(words.row, minlength=rows), "word_chars": per_text(~space & (data & 0xC0 != 0x80)),
            "n_symbols": per_text(SYMBOLS[data]), "n_dup_lines": _repeated_lines(data, offsets, words),
            "n_repeat_words": np.bincount(words.row[_in_repeated_windows(words, 3)], minlength=rows),
            "covered_words": covered, "longest_repeat": longest}


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    rows, breaks = len(offsets) - 1, np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, words.start)
    first = np.ones(len(line), bool)  # the first word of each line that has one
    first[1:] = (line[1:] != line[:-1]) | (words.row[1:] != words.row[:-1])
    row, line = words.row[first], line[first]
    edges = np.concatenate([[-1], breaks, [len(data)]])
    hashes = span_hashes(data, np.maximum(edges[line] + 1, offsets[row]), np.minimum(edges[line + 1], offsets[row + 1]))
    order = np.lexsort((hashes, row))
    again = (np.diff(row[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(row[order][1:][again], minlength=rows)


def _repeated_windows(words: Words, size: int) -> np.ndarray:
    """First words of the windows that their text holds twice or more."""
    windows = window_hashes(words.hash, size)
    start = np.flatnonzero(words.row[:len(windows)] == words.row[size - 1:]) if len(windows) else np.empty(0, int)
    own = windows[start] ^ (words.row[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return np.sort(start[order][twice])


def _covered(count: int, start: np.ndarray, length) -> np.ndarray:
    edges = np.bincount(start, minlength=count + 1) - np.bincount(start + length, minlength=count + 1)
    return np.cumsum(edges)[:count] > 0


def _in_repeated_windows(words: Words, size: int) -> np.ndarray:
    return _covered(len(words.row), _repeated_windows(words, size), size)


def repeats(words: Words, rows: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words that repeated substrings of ``least`` or more words cover, and the longest one's words.

    Only texts that repeat a window of ``least`` words have any, so only these get a suffix array.
    """
    covered, longest = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    has = np.zeros(rows, bool)
    has[words.row[_repeated_windows(words, least)]] = True
    at = np.flatnonzero(has[words.row])
    if len(at):
        row = words.row[at]
        order, common = suffix_array(row, words.hash[at])
        length = np.zeros(len(at), np.int64)  # of the longest substring from each word that stands elsewhere too
        length[order] = np.maximum(np.append(common, 0), np.append(0, common))
        start = np.flatnonzero(length >= least)
        np.maximum.at(longest, row[start], length[start])
        covered = np.bincount(row[_covered(len(at), start, length[start])], minlength=rows)
    return covered, longest


def suffix_array(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all texts in order, text by text, and how many words each shares with the next."""
    n = len(row)
    rank = np.unique(word, return_inverse=True)[1] + row * n  # a text's ranks lie together
    rank = np.unique(rank, return_inverse=True)[1]
    ranks, size = [rank], 1  # ranks[k]: by the first 2 ** k words
    while rank.max() < n - 1:
        following = np.full(n, -1)
        inside = np.flatnonzero(row[:-size] == row[size:]) if size < n else np.empty(0, int)
        following[inside] = rank[inside + size]
        rank = np.unique(rank * (n + 1) + following + 1, return_inverse=True)[1]
        ranks.append(rank)
        size *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[k], -1)
        step = (padded[np.minimum(a, n)] == padded[np.minimum(b, n)]) * (1 << k)
        a, b = a + step, b + step
    return order, a - order[:-1]


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The rows that the rules keep, as they were."""
    return apart_from(COLUMN, lambda df: rate_quality(df, **limits).where(F.col(f"{COLUMN}.kept")), docs)
