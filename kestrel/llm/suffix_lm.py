"""Language-model scores of texts under a probabilistic suffix tree of words.

Symbols are all words and the end of a text, known by their hashes. Every symbol
that repeats is a context of one. A context of two or three symbols becomes a
state if it predicts the training texts better than its own shorter context when
each word is left out in turn. Words and pairs
of words are counted first: each slice of the texts sends those it holds, once
each, to the tasks that add them up, and gets their counts back. The slice's
tokens wait in a file in the run's folder meanwhile. Then the words
whose context of two repeats are dealt out by that context, so that every state
is trained, tested and used in the task that holds it; no task or driver ever
holds the tree or the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.files import create, open_input
from kestrel.llm.words import LOWER, SPACED, find_words, mix, text_bytes, text_slices
from kestrel.session import scratch_folder

START, END = 0, 1  # symbols; those of words are their hashes
SYMBOL_BITS, PAIR_BITS = 64, 52
TOGETHER = 4 << 20  # bytes of text in a slice: the larger, the fewer words and pairs are sent
STEPS = 4096  # a log10 probability travels in steps of 1 / STEPS
DEALT = "part int, slice long, kind int, items binary, docs binary"
COUNTED = "slice long, kind int, part int, items binary, tokens long, words long"
FOUND = "slice long, kind int, items binary, docs binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def score_texts(docs: DataFrame, held_out, weight: float = 2.0, gain: float = 1.0) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``doc_id, text``.

    ``held_out`` is a condition on the columns of ``docs``; the other rows are learned from, and so are rows where
    it is null. Tokens are words, A-Z in lower case, and an end per text; null and empty texts are one end.
    Rows that repeat, or share an id, count and are scored each.
    ``base_score`` is the log10 probability under smoothed single-word counts. A state mixes its counts with
    ``weight`` times its shorter context's distribution, and needs a left-out gain of ``gain`` nats, which must be
    over 0. For a context of one, ``weight`` is multiplied by its count to the power of 0.7, and no gain is needed.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder, parts = scratch_folder(spark, "suffix_lm"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.mapInArrow(_deal_counts(parts, f"{folder}/tokens"), DEALT) \
        .repartition(parts, "part").sortWithinPartitions("part", "kind") \
        .mapInArrow(_by("part", "kind", _add_up), COUNTED).write.parquet(f"{folder}/counted")
    counted = spark.read.schema(COUNTED).parquet(f"{folder}/counted")
    total, distinct = (n or 0 for n in counted.agg(F.sum("tokens"), F.sum("words")).first())
    return counted.drop("tokens", "words").repartition(parts, "slice").sortWithinPartitions("slice", "kind", "part") \
        .mapInArrow(_by("slice", None, _deal_contexts(parts, total, distinct, weight)), DEALT) \
        .repartition(parts, "part").sortWithinPartitions("part", "kind") \
        .mapInArrow(_by("part", "kind", _score_part(weight, gain)), FOUND) \
        .repartition(parts, "slice").sortWithinPartitions("slice", "kind") \
        .mapInArrow(_by("slice", None, _sum_up(total)), SCORES)


def _by(key: str, second: str | None, results: Callable[[list[dict]], pa.RecordBatch]):
    """``results`` of each run of rows that agree in ``key`` and ``second``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for row in (r for b in batches for i in range(0, len(b), 16) for r in b[i:i + 16].to_pylist()):
            if rows and (row[key] != rows[0][key] or second and row[second] != rows[0][second]):
                yield results(rows)
                rows = []
            rows.append(row)
        if rows:
            yield results(rows)
    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], list(names))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs: that many, then all lowest bytes, all second ones..."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view("<i8")[:, 0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by their distances; there must be one."""
    return keys[:1].tobytes() + pack_numbers(np.diff(keys))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.append(np.frombuffer(data, np.uint64, 1), unpack_numbers(data[8:]).astype(np.uint64)))


def _stored(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _loaded(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_next_batch()


def _edges(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where each part's keys begin among ascending ones of so many bits; a part has an even share of their range."""
    return np.searchsorted((keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


class _Line:
    """The tokens of a slice's texts in a row, each text after a start, with its distinct symbols and pairs."""

    def __init__(self, symbols: np.ndarray, token: np.ndarray, size: np.ndarray):
        self.symbols, self.size = symbols, size
        self.row = np.repeat(np.arange(len(size)), size)
        self.token = token
        first = np.cumsum(size) - size
        self.place = np.arange(len(token)) - first[self.row]
        self.before = np.where(self.place > 0, np.roll(token, 1), START)
        pairs, pair = np.unique(self.before * len(symbols) + token, return_inverse=True)
        keys = mix(mix(symbols[pairs // len(symbols)] + np.uint64(1)) + symbols[pairs % len(symbols)])
        self.pairs, of = np.unique(keys >> np.uint64(64 - PAIR_BITS), return_inverse=True)
        self.pair = of[pair]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Texts that take about ``TOGETHER`` bytes: their rows, with the number of tokens, and all their tokens."""
    texts, hashes, taken = [], [], 0
    for batch in batches:
        for first, last in text_slices(batch, "text"):
            part = batch.slice(first, last - first)
            data, offsets = text_bytes(part.column("text"))
            words = find_words(LOWER[data], offsets, SPACED)
            texts.append(pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("held_out"),
                 pa.array(np.bincount(words.row, minlength=len(part)) + 1)], ["doc_id", "held_out", "n_tokens"]))
            hashes.append(words.hash)
            taken += len(data)
            if taken >= TOGETHER:
                yield _with_ends(texts, hashes)
                texts, hashes, taken = [], [], 0
    if texts:
        yield _with_ends(texts, hashes)


def _with_ends(texts: list[pa.RecordBatch], hashes: list[np.ndarray]) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = pa.Table.from_batches(texts).combine_chunks().to_batches()[0]
    ends = np.cumsum(rows.column("n_tokens").to_numpy()) - 1
    token = np.full(ends[-1] + 1, END, np.uint64)
    is_word = np.ones(len(token), bool)
    is_word[ends] = False
    token[is_word] = np.concatenate(hashes)
    return rows, token


def _deal_counts(parts: int, folder: str):
    """Rows of kind 0 hold a slice's texts and where its tokens lie, of kind 1 its symbols and of kind 2 its pairs,
    with their counts in the training texts. A task writes the tokens of all its slices to one file."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number, path, stream = TaskContext.get().partitionId() << 32, "", None
        try:
            for texts, token in _slices(batches):
                if stream is None:
                    path, stream = create(folder, ".tokens")
                symbols, token = np.unique(np.append(token, np.uint64(START)), return_inverse=True)
                line = _Line(symbols, token[:-1], texts.column("n_tokens").to_numpy())
                train = ~texts.column("held_out").to_numpy(zero_copy_only=False).astype(bool)[line.row]
                keys, tokens = (zstandard.compress(x) for x in (pack_keys(symbols), pack_numbers(line.token)))
                place = np.array([stream.tell(), len(keys), len(tokens)])
                stream.write(keys + tokens)
                out = [(number % parts, number, 0, _stored(texts), place.tobytes() + path.encode())]
                for kind, keys, of, bits in ((1, symbols[1:], line.token - 1, SYMBOL_BITS),
                                             (2, line.pairs, line.pair, PAIR_BITS)):
                    counts, edges = np.bincount(of[train], minlength=len(keys)), _edges(keys, bits, parts)
                    out += [(p, number, kind, pack_keys(keys[i:j]), pack_numbers(counts[i:j]))
                            for p, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
                yield _batch(out, DEALT)
                number += 1
        finally:
            if stream is not None:
                stream.close()
    return deal


def _read_line(place: bytes, size: np.ndarray) -> _Line:
    at, keys, tokens = np.frombuffer(place, np.int64, 3).tolist()
    with open_input(place[24:].decode()) as file:
        data = file.read_at(keys + tokens, at)
    return _Line(unpack_keys(zstandard.decompress(data[:keys])), unpack_numbers(zstandard.decompress(data[keys:])), size)


def _add_up(rows: list[dict]) -> pa.RecordBatch:
    """The counts over all slices, for each slice in the order in which it sent its own."""
    kind, part, tokens, words = rows[0]["kind"], rows[0]["part"], 0, 0
    if kind == 0:
        return _batch([(r["slice"], 0, i, r[c], 0, 0) for r in rows for i, c in enumerate(("items", "docs"))], COUNTED)
    keys = [unpack_keys(r["items"]) for r in rows]
    edges = np.cumsum([0, *map(len, keys)])
    own = np.concatenate([unpack_numbers(r["docs"]) for r in rows])
    _, of = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(of, own).astype(np.int64)
    if kind == 1:
        tokens, words = int(sums.sum()), int((sums > 0).sum())
    return _batch([(r["slice"], kind, part, pack_numbers(sums[of[i:j]]), 0 if i else tokens, 0 if i else words)
                   for r, i, j in zip(rows, edges, edges[1:])], COUNTED)


def _deal_contexts(parts: int, total: int, distinct: int, weight: float):
    """Rows of kind 0 hold a slice's texts with what is known of them so far, and of kind 1 its tokens by context."""
    def deal(rows: list[dict]) -> pa.RecordBatch:
        number, texts = rows[0]["slice"], _loaded(rows[0]["items"])
        size = texts.column("n_tokens").to_numpy()
        line = _read_line(rows[1]["items"], size)
        symbols = line.symbols
        # The parts hold ascending ranges of the keys, so their counts follow each other as the keys do.
        single, pair = (np.concatenate([unpack_numbers(r["items"]) for r in rows[2:] if r["kind"] == kind])
                        for kind in (1, 2))
        single, pair = np.append(single[0], single), pair[line.pair]  # as many starts as ends
        base = (single[line.token] + 0.5) / (total + 0.5 * (distinct + 1))
        # The more often a word stands in the texts, the more different words follow it, also new ones.
        n = np.maximum(single[line.before], 1)
        other = weight * n ** 0.7
        short = np.where(n > 1, (pair + other * base) / (n + other), base)
        # The pair before a token is its context; one that doesn't repeat in training can't be a state.
        context = np.roll(line.pair, 1)
        deep = (line.place > 0) & (np.roll(pair, 1) > 1)
        sums = [np.bincount(line.row[of], v[of], len(size)) for v, of in (
            (single[line.token] > 0, slice(None)), (np.log10(base), slice(None)), (np.log10(short), ~deep))]
        for name, values in zip(("n_known", "base_score", "score"), sums):
            texts = texts.append_column(name, pa.array(values))
        out = [(number % parts, number, 0, _stored(texts), b"")]
        deep = np.flatnonzero(deep)
        deep = deep[np.argsort(context[deep], kind="stable")]
        context, row = context[deep], line.row[deep]
        third = symbols[np.where(line.place[deep] > 2, line.token[deep - 3], START)].astype(np.uint32)
        following = symbols[line.token[deep]].astype(np.uint32)
        steps = np.rint(-np.log10(short[deep]) * STEPS).astype(np.uint16)
        train = ~texts.column("held_out").to_numpy(zero_copy_only=False).astype(bool)[row]
        new = np.append(True, context[1:] != context[:-1])[:len(context)]
        edges = np.searchsorted(context, _edges(line.pairs, PAIR_BITS, parts))
        for p, (i, j) in enumerate(zip(edges, edges[1:])):
            if i < j:
                keys = pack_keys(line.pairs[context[i:j][new[i:j]]])
                content = b"".join(x[i:j].tobytes() for x in (third, following, steps)) + keys
                marks = pack_numbers(row[i:j] * 4 + new[i:j] * 2 + train[i:j])
                out.append((p, number, 1, zstandard.compress(content), zstandard.compress(marks)))
        return _batch(out, DEALT)
    return deal


def state_probabilities(context: np.ndarray, third: np.ndarray, following: np.ndarray, short: np.ndarray,
                        train: np.ndarray, weight: float, gain: float) -> np.ndarray:
    """The probability of each next symbol under the longest state that fits, for entries of a context of two, the
    symbol before it, the next symbol and its probability under the shorter context."""
    out, state = short, np.unique(context, return_inverse=True)[1]
    for size in (2, 3):
        if size == 3:
            state = np.unique((state.astype(np.uint64) << np.uint64(32)) | third, return_inverse=True)[1]
        pair = np.unique((state.astype(np.uint64) << np.uint64(32)) | following, return_inverse=True)[1]
        together, n = np.bincount(pair, train)[pair], np.bincount(state, train)[state]
        left_out = np.log((together - 1 + weight * out) / (n - 1 + weight) / out, where=train & (n > 1),
                          out=np.zeros(len(out)))
        kept = (np.bincount(state, left_out) >= gain)[state]
        out = np.where(kept, (together + weight * out) / (n + weight), out)
    return out


def _score_part(weight: float, gain: float):
    def score(rows: list[dict]) -> pa.RecordBatch:
        if rows[0]["kind"] == 0:
            return _batch([(r["slice"], 0, r["items"], b"") for r in rows], FOUND)  # the texts themselves pass through
        data = [zstandard.decompress(r["items"]) for r in rows]
        marks = [unpack_numbers(zstandard.decompress(r["docs"])) for r in rows]
        third, following, steps = (
            np.concatenate([np.frombuffer(d, kind, len(m), at * len(m)) for d, m in zip(data, marks)])
            for kind, at in ((np.uint32, 0), (np.uint32, 4), (np.uint16, 8)))
        context = np.concatenate([unpack_keys(d[10 * len(m):])[np.cumsum(m >> 1 & 1) - 1]
                                  for d, m in zip(data, marks)])
        train = np.concatenate([m & 1 == 1 for m in marks])
        found = np.log10(state_probabilities(context, third, following, 10 ** (steps / -STEPS), train, weight, gain))
        edges, out = np.cumsum([0, *map(len, marks)]), []
        for r, m, i, j in zip(rows, marks, edges, edges[1:]):
            doc, local = np.unique(m >> 2, return_inverse=True)
            out.append((r["slice"], 1, np.bincount(local, found[i:j]).tobytes(), pack_numbers(doc)))
        return _batch(out, FOUND)
    return score


def _sum_up(total: int):
    """Each slice's texts with what all parts have found."""
    def finish(rows: list[dict]) -> pa.RecordBatch:
        texts = _loaded(rows[0]["items"])
        score = texts.column("score").to_numpy().copy()
        for r in rows[1:]:
            found = np.frombuffer(r["items"], float)
            score[unpack_numbers(r["docs"])] += found
        return pa.RecordBatch.from_arrays(
            [texts.column("doc_id"), texts.column("held_out"), texts.column("n_tokens"),
             texts.column("n_known").cast(pa.int64()), pa.array(np.full(len(texts), total)), texts.column("base_score"),
             pa.array(score)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return finish
