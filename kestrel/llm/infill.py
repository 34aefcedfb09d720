"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut in three parts that are written in another order, so that a
model learns to write the middle last. Texts travel as pieces of bounded
length, keyed by their place in the output; partitioned by text and sorted by
place, they stream past, so that no task holds more than one piece at a time.
Sorting the same pieces by their old places gives the texts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the middle and the suffix, in the order of the text.
MARKS = ("<P>", "<M>", "<S>")
#: The parts of each form, by their number in the text.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

TEXTS = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long"
PIECES = f"text_key long, row_key long, place long, pieces long, {TEXTS}"
TEXT_COLUMNS, PIECE_COLUMNS = ([c.split()[0] for c in ddl.split(", ")] for ddl in (TEXTS, PIECES))
_TYPES = [pa.string() if c == "form" else pa.int64() for c in PIECE_COLUMNS] + [pa.string()]


def infill_pieces(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                  piece_chars: int = 1 << 16) -> DataFrame:
    """Every row of ``doc_id, text`` as pieces of its training text, ``pieces`` of them, numbered by ``place``.

    Where a text is cut, and its ``form``, follow from a hash of ``seed`` and the decimal ``doc_id``, so a second run
    gives the same. ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; each part follows its mark.
    ``plain`` texts stay as they are: ``plain_percent`` of all, empty ones, and those that hold a mark, as they could
    not be told apart from marked ones. Null texts count as empty. Rows that repeat an id are cut alike, each in its
    own pieces; a null id is hashed as no digits.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                part = batch.slice(first, 256)
                for key, row, doc_id, text in zip(*(part.column(c).to_pylist() for c in
                                                    ("text_key", "row_key", "doc_id", "text"))):
                    text = text or ""
                    form, a, b = _cuts(text, "" if doc_id is None else str(doc_id), seed, plain_percent, spm_percent)
                    if form == "plain":
                        out = _chunks("", text, piece_chars)
                    else:
                        parts = text[:a], text[a:b], text[b:]
                        out = [x for i in FORMS[form] for x in _chunks(MARKS[i], parts[i], piece_chars)]
                    sizes = (None, None) if form == "plain" else (a, b - a)
                    rows += [(key, row, i, len(out), doc_id, len(text), form, *sizes, x) for i, x in enumerate(out)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)],
                                                 [*PIECE_COLUMNS, "piece"])

    # Rows are dealt by content and only told apart by their number, which a repeated attempt may give anew.
    return docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.monotonically_increasing_id().alias("row_key"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, f"{PIECES}, piece string")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """One row per text, with the whole training text in ``output``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        for batch in batches:
            last, texts = [], []
            for i, (piece, of) in enumerate(zip(batch.column("piece").to_pylist(), batch.column("pieces").to_pylist())):
                held.append(piece)
                if len(held) == of:
                    last.append(i)
                    texts.append("".join(held))
                    held = []
            yield _with(batch.take(pa.array(last, pa.int64())), TEXT_COLUMNS, output=pa.array(texts, pa.string()))
    return in_order(pieces).mapInArrow(join, f"{TEXTS}, output string")


def in_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a text in one partition, one after the other."""
    return pieces.repartition("text_key").sortWithinPartitions("text_key", "row_key", "place")


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """One row per text, with the SHA-256 of its training text, and of the text that is restored from it.

    The restored text comes from the marks in the output alone. Its pieces are already in the right partition, so they
    are sorted again without a second shuffle.
    """
    restored = in_order(pieces).mapInArrow(_restore, f"{PIECES}, piece binary, output_sha256 string")
    return restored.sortWithinPartitions("text_key", "row_key", "place") \
        .mapInArrow(_restored_digests, f"{TEXTS}, output_sha256 string, restored_sha256 string")


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces without marks, under their places in the text; the last one of the output carries its digest."""
    marks = {m.encode(): i for i, m in enumerate(MARKS)}
    digest, part = hashlib.sha256(), 0
    for batch in batches:
        places, digests = batch.column("place").to_pylist(), [None] * len(batch)
        pieces = batch.column("piece").cast(pa.binary()).to_pylist()
        for i, (form, of) in enumerate(zip(batch.column("form").to_pylist(), batch.column("pieces").to_pylist())):
            digest.update(pieces[i])
            if places[i] == of - 1:
                digests[i], digest = digest.hexdigest(), hashlib.sha256()
            if form != "plain":
                mark = marks.get(pieces[i][:3])
                if mark is not None:
                    part, pieces[i] = mark, pieces[i][3:]
                places[i] += part << 40
        yield _with(batch, PIECE_COLUMNS, place=pa.array(places, pa.int64()), piece=pa.array(pieces, pa.binary()),
                    output_sha256=pa.array(digests, pa.string()))


def _restored_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, seen, output = hashlib.sha256(), 0, None
    for batch in batches:
        last, outputs, digests = [], [], []
        for i, (piece, of, whole) in enumerate(zip(*(batch.column(c).to_pylist()
                                                     for c in ("piece", "pieces", "output_sha256")))):
            digest.update(piece)
            seen, output = seen + 1, whole or output
            if seen == of:
                last.append(i)
                outputs.append(output)
                digests.append(digest.hexdigest())
                digest, seen, output = hashlib.sha256(), 0, None
        yield _with(batch.take(pa.array(last, pa.int64())), TEXT_COLUMNS, output_sha256=pa.array(outputs, pa.string()),
                    restored_sha256=pa.array(digests, pa.string()))


def _cuts(text: str, doc_id: str, seed: int, plain_percent: int, spm_percent: int) -> tuple[str, int, int]:
    """A text's form, and where its middle starts and ends."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in MARKS):
        return "plain", 0, 0
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return "spm" if order % 100 < spm_percent else "psm", a, b


def _chunks(mark: str, text: str, size: int) -> list[str]:
    """A part in pieces of ``size`` characters, one at least; the first also holds the mark."""
    if len(text) <= size:
        return [mark + text]
    return [mark * (i == 0) + text[i:i + size] for i in range(0, len(text), size)]


def _with(batch: pa.RecordBatch, names: list[str], **columns: pa.Array) -> pa.RecordBatch:
    """The named columns of a batch, with some set or added."""
    own = {n: batch.column(n) for n in names} | columns
    return pa.RecordBatch.from_arrays([*own.values()], [*own])
