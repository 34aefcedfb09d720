"""Token ids in compressed binary files that give any short document by itself.

A file holds each document's ids as one zstandard frame. All frames share a
dictionary trained on serialized ids, which makes short documents small. Then
come the columns of the index (doc_id, has_id, end of frame, tokens) and a
trailer: rows, bytes per id, the dictionary's SHA-256 and ``TOKF``.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.files import create, locate, open_input
from kestrel.llm.tokens import TextEncoder, read_tokenizer, with_end
from kestrel.llm.words import text_slices

TRAILER = "<QQ32s4s"
TRAILER_SIZE = struct.calcsize(TRAILER)
MANIFEST = "file string, task int, part int, documents long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, level: int = 3,
                 sample_documents: int = 1000, file_tokens: int = 1 << 26) -> DataFrame:
    """Write every text's ids and ``end_id`` to files in ``folder``, in ascending order of ``doc_id`` (null
    first), and return the manifest, itself a table in the folder.

    Null and empty texts are ``end_id`` alone. The dictionary is trained on about ``sample_documents``
    documents, at most 16 kB of each; every document is written. A file is closed once it has ``file_tokens``.
    """
    spark, encoder = docs.sparkSession, read_tokenizer(tokenizer)
    docs = docs.select("doc_id", "text")
    dictionary = _dictionary(docs, encoder, sample_documents)
    digest = hashlib.sha256(dictionary).hexdigest()
    system, inside = locate(folder)
    system.create_dir(inside, recursive=True)
    with system.open_output_stream(f"{inside.rstrip('/')}/{digest}.dictionary") as f:
        f.write(dictionary)
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_writer(folder, encoder, end_id, dictionary, level, file_tokens), MANIFEST)
     .write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the files in ``folder``: ``doc_id, start`` (ids of the documents before it)``, n_tokens``
    and ``ids``, unsigned 32-bit little-endian."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return files.select("file", "start").repartition(max(1, manifest.count())).mapInArrow(_reader(folder), TOKENS)


def read_document(path: str, doc_id: int, dictionary: bytes) -> np.ndarray | None:
    """One document's ids, by the index and a single range read."""
    import zstandard
    with open_input(path) as f:
        index = _index(f, dictionary)
        at = np.flatnonzero((index.doc_id == doc_id) & index.has_id)
        if not len(at):
            return None
        first = int(index.end[at[0] - 1]) if at[0] else 0
        f.seek(first)
        frame = f.read(int(index.end[at[0]]) - first)
    shared = zstandard.ZstdCompressionDict(dictionary)
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(frame), index.kind)


def _dictionary(docs: DataFrame, tokenizer: str, documents: int) -> bytes:
    import zstandard
    every = max(1, docs.count() // documents)
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) \
        .select(F.substring("text", 1, 16_384).alias("text")).limit(4 * documents).collect()
    texts = pa.array([r["text"] for r in rows], pa.string())
    encoder = TextEncoder(tokenizer)
    ids, at = encoder.encode(texts)
    ids = ids.astype(_kind(encoder))
    samples = [ids[a:b].tobytes() for a, b in zip(at, at[1:]) if b > a]
    try:
        return zstandard.train_dictionary(64 << 10, samples).as_bytes()
    except zstandard.ZstdError:  # too few to train on: the ids themselves serve as one
        return (b"".join(samples) + bytes(8))[:64 << 10]


def _kind(encoder: TextEncoder) -> type:
    return np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32


def _writer(folder, tokenizer, end_id, dictionary, level, file_tokens):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext
        encoder, task = TextEncoder(tokenizer), TaskContext.get().partitionId()
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=level)
        pack = zstandard.ZstdCompressor(level=level, dict_data=shared).compress
        kind, part, tokens, out, index = _kind(encoder), 0, 0, None, []

        def close():
            nonlocal out, index, tokens, part
            doc_id, size, length = (np.concatenate(x) for x in zip(*index))
            has_id = np.concatenate([np.asarray(d.is_valid()) for d in ids_seen])
            for column in (doc_id, has_id.astype(np.int64), np.cumsum(size), length):
                out.write(column.astype("<i8").tobytes())
            out.write(struct.pack(TRAILER, len(doc_id), np.dtype(kind).itemsize, hashlib.sha256(dictionary).digest(), b"TOKF"))
            out.close()
            row = pa.RecordBatch.from_pylist([dict(file=name, task=task, part=part, documents=len(doc_id),
                                                   tokens=int(tokens))], schema)
            out, index, tokens, part = None, [], 0, part + 1
            ids_seen.clear()
            return row

        ids_seen: list[pa.Array] = []
        name = ""
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                if out is None:
                    name, out = create(folder, ".tokens")
                ids, at = with_end(*encoder.encode(batch.column("text")[first:last]), end_id)
                ids, sizes = ids.astype(kind), []
                for a, b in zip(at, at[1:]):
                    sizes.append(out.write(pack(ids[a:b])))
                doc_id = batch.column("doc_id")[first:last]
                ids_seen.append(doc_id)
                index.append((doc_id.fill_null(0).to_numpy(), np.array(sizes, np.int64), np.diff(at)))
                tokens += len(ids)
                if tokens >= file_tokens:
                    yield close()
        if out is not None:
            yield close()

    schema = pa.schema([("file", pa.string()), ("task", pa.int32()), ("part", pa.int32()),
                        ("documents", pa.int64()), ("tokens", pa.int64())])
    return write


class _index:
    """The index at the end of an open file; the dictionary must be the one it was written with."""

    def __init__(self, f, dictionary: bytes):
        f.seek(f.size() - TRAILER_SIZE)
        rows, width, digest, magic = struct.unpack(TRAILER, f.read(TRAILER_SIZE))
        if magic != b"TOKF" or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file of this dictionary")
        f.seek(f.size() - TRAILER_SIZE - 32 * rows)
        self.doc_id, has_id, self.end, self.tokens = np.frombuffer(f.read(32 * rows), "<i8").reshape(4, rows)
        self.has_id, self.kind = has_id == 1, np.dtype(f"<u{width}")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        unpack = dictionary = None
        for row in (r for b in batches for r in b.to_pylist()):
            with open_input(row["file"]) as f:
                if unpack is None:
                    f.seek(f.size() - TRAILER_SIZE)
                    digest = struct.unpack(TRAILER, f.read(TRAILER_SIZE))[2].hex()
                    with open_input(f"{folder}/{digest}.dictionary") as d:
                        dictionary = d.read()
                    shared = zstandard.ZstdCompressionDict(dictionary)
                    unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
                index = _index(f, dictionary)
                start = row["start"] + np.cumsum(index.tokens) - index.tokens
                f.seek(0)
                first = 0
                while first < len(start):  # about 4 MB of frames at a time
                    begin = int(index.end[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(index.end, begin + (4 << 20), side="right")))
                    block = f.read(int(index.end[last - 1]) - begin)
                    edges = [0, *(index.end[first:last] - begin).tolist()]
                    ids = [np.frombuffer(unpack(block[a:b]), index.kind).astype("<u4").tobytes()
                           for a, b in zip(edges, edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(index.doc_id[first:last], mask=~index.has_id[first:last]),
                         pa.array(start[first:last]), pa.array(index.tokens[first:last]), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last
    return read
