"""Words of whole Arrow text columns, found and hashed with NumPy.

A word is a run of bytes of one class (``SPACED`` or ``ALPHANUMERIC``) inside
one text. Words are compared by a 64-bit hash of their bytes: a polynomial
whose prefix sums give every word's hash without a loop over words, or
XXH3 for words that are very long.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
LONG_BYTES = 512
_BYTES = np.arange(256)
#: Everything but the six ASCII white-space characters.
SPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Digits, lower-case letters and every character outside ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """One entry per word, in text order: its row, byte span and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(first, last + 1)`` whose texts take ``max_bytes`` together, or one longer text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(total, total[first] + max_bytes, side="right")) - 1)
        yield first, last
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offsets in them. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits may choose a partition."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    out = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))
    # Regular texts of 1,024 letters can agree in any such polynomial, so long spans get another kind of hash.
    for i in np.flatnonzero(end - start >= LONG_BYTES):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]])
    return out


def find_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of true values that don't cross from one text to the next."""
    filled = offsets[:-1] < offsets[1:]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    start, end = find_spans(kind[data], offsets)
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, span_hashes(data, start, end))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, in order; windows may cross texts, so callers mask those."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out + words[i:i + count] + np.uint64(i + 1))
    return out
