"""Packing documents into fixed-length training sequences by length patterns.

A pattern is up to three piece lengths that fill a sequence exactly. How often
each is used is fitted to the histogram of lengths by non-negative least
squares; what rounding leaves over is packed best-fit. The driver sees the
histogram alone (one count per length), and every document finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tokens import TextEncoder, read_tokenizer, with_end
from kestrel.llm.words import text_slices
from kestrel.session import scratch_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go: one row per piece with ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``.

    A document is its text's ids and ``end_id``; null and empty texts are that
    one id. Only documents over ``capacity`` are cut, into full pieces after a
    shorter first one. Repeated rows and null ids are packed like any other.
    """
    spark = docs.sparkSession
    at = scratch_folder(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(_cutter(read_tokenizer(tokenizer), capacity, end_id), PIECES) \
        .write.parquet(at)
    pieces = spark.read.schema(PIECES).parquet(at)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    plan = spark.sparkContext.broadcast(tuple(places(pattern_plan(counts))))
    return (pieces.join(base, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank"))
            .mapInArrow(_placer(plan), "doc_id long, piece int, start long, length long, ids_crc32 long,"
                                       " sequence_id long, offset long"))


def _cutter(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, task = TextEncoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                ids, at = with_end(*encoder.encode(batch.column("text")[first:last]), end_id)
                total = np.diff(at)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = total - (pieces - 1) * capacity  # the first piece takes what full ones leave
                start = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, short[row], capacity)
                order = np.argsort(length, kind="stable")
                nth = np.empty(len(row), np.int64)
                new = np.bincount(length, minlength=capacity + 1)
                nth[order] = np.arange(len(row)) + (seen - np.cumsum(new) + new)[length[order]]
                seen += new
                begin = at[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last].take(pa.array(row)).cast(pa.int64()),
                     pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                     pa.array(np.full(len(row), task), pa.int32()), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return cut


Plan = list[tuple[tuple[int, ...], int]]


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence with one to three lengths that occur, longest first, padded with 0."""
    capacity = len(counts) - 1
    a, b = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0) & (a > 0)
    found = np.stack([a[keep], b[keep], c[keep]], 1)
    return found[((counts[found] > 0) | (found == 0)).all(1)]


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative uses of each pattern that bring the lengths used closest to ``counts``, by accelerated projected
    gradient. A length's error weighs as its tokens do: short pieces left over still fill gaps later."""
    size = len(counts)
    weight = np.arange(size) / size
    used = lambda x: sum(np.bincount(patterns[:, i], x, size) for i in range(3))
    power = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        power = (weight * used(power / np.linalg.norm(power)))[patterns].sum(1)
    step = 1 / (1.05 * np.linalg.norm(power))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        nearer = np.maximum(0, y - step * (weight * (used(y) - counts))[patterns].sum(1))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = nearer, nearer + (before - 1) / t * (nearer - x)
    return x


def pattern_plan(counts: np.ndarray) -> Plan:
    """Sequences that hold every counted piece once, as (lengths, how many such sequences)."""
    left, plan = counts.astype(np.int64).copy(), []
    full = len(left) - 1
    if left[full]:
        plan.append(((full,), int(left[full])))
        left[full] = 0
    patterns = length_patterns(left)
    if len(patterns):
        fitted = fit_counts(patterns, left)
        for i in np.argsort(-fitted, kind="stable")[:int((fitted >= 1).sum())]:
            parts = tuple(int(p) for p in patterns[i] if p)
            n = min(int(fitted[i]), *(int(left[p]) // parts.count(p) for p in parts))
            if n:
                plan.append((parts, n))
                for p in parts:
                    left[p] -= n
    return plan + best_fit(left)


def best_fit(left: np.ndarray) -> Plan:
    """Longest pieces first, each into the fullest sequence that still takes it; equal sequences move together."""
    capacity = len(left) - 1
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        n, space = int(left[length]), length
        while n:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:
                each = capacity // length
                for copies, many in ((each, n // each), (n % each, 1)):
                    if copies and many:
                        room[capacity - copies * length].append(((length,) * copies, many))
                break
            parts, many = room[space].pop()
            if many > n:
                room[space].append((parts, many - n))
            many = min(n, many)
            room[space - length].append((parts + (length,), many))
            n -= many
            space = min(space, max(length, space - length))
    return [x for same in room for x in same]


class Places(NamedTuple):
    """Per run of equal places, sorted by length and rank: key, first sequence and offset."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places(plan: Plan) -> Places:
    """Which ranks of each length go to which sequences; its size depends on the capacity, not on the documents."""
    rows, taken, sequence = [], {}, 0
    for parts, many in plan:
        offset = 0
        for length in parts:
            rank = taken.get(length, 0)
            rows.append(((length << 48) + rank, sequence, offset))
            taken[length] = rank + many
            offset += length
        sequence += many
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return Places(*table.T.copy())


def _placer(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sequence, offset = plan.value
        for batch in batches:
            want = (batch.column("length").to_numpy() << 48) + batch.column("rank").to_numpy()
            run = np.searchsorted(key, want, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[run] + want - key[run]), pa.array(offset[run])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return place
