"""Web archives: WARC records in ZIP packages, read in place.

A package holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.txt`` with each record's offset and size. Both are stored
uncompressed in the ZIP, so a reader finds them through the central directory
and reads any record by its byte range, without unpacking the archive.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.files import create, open_input

DATA, INDEX = "archive/data.warc.gz", "indexes/index.txt"
ID = "urn:page:"
MANIFEST = "file string, records long"
RECORDS = ("page_id long, record_type string, refers_to long, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_payload: int = 0,
                   file_bytes: int = 1 << 28) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` and return the manifest, itself a table in ``folder``.

    Of equal payloads of at least ``min_payload`` bytes the one with the largest ``page_id`` is stored and the
    others are revisits of it. A null html is an empty payload; a row with a null id is always stored; rows that
    repeat the largest id are all stored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    groups = pages.where(F.length("payload") >= min_payload).groupBy("digest") \
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1")
    # A table of its own: the join below may then split a payload that a large share of all pages have.
    groups.select("digest", "stored_id").write.parquet(f"{folder}/copies")
    copies = spark.read.schema("digest binary, stored_id long").parquet(f"{folder}/copies")
    refers = F.when((F.length("payload") >= min_payload) & (F.col("page_id") != F.col("stored_id")), F.col("stored_id"))
    pages.join(copies, "digest", "left").select("page_id", "url", "digest", refers.alias("refers_to"), "payload") \
        .mapInArrow(_writer(folder, date, file_bytes), MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, range_bytes: int = 8 << 20) -> DataFrame:
    """All records of the archives in ``folder``, read in ranges of about ``range_bytes``.

    ``payload_digest`` and ``payload_bytes`` tell of the full payload, also for revisits, whose own ``payload``
    is null. For stored ones they are computed from the bytes read. ``payloads=False`` leaves all payloads null.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = max(1, manifest.count())
    ranges = manifest.repartition(files).mapInArrow(_ranges(range_bytes), "file string, first long, sizes array<long>")
    return ranges.repartition(max(files, spark.sparkContext.defaultParallelism)).mapInArrow(_reader(payloads), RECORDS)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(row: dict, date: str) -> bytes:
    """A response, or a revisit whose HTTP header still tells the full length."""
    body = row["payload"] if row["refers_to"] is None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    uri = "".join(f"%{ord(c):02X}" if c < " " else c for c in row["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <{ID}{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{_base32(row['digest'])}",
             f"Content-Length: {len(http) + len(body)}"]
    if row["url"] is not None:
        lines.append(f"WARC-Target-URI: {uri}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{ID}{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def _writer(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, len(batch), 256) for row in batch[i:i + 256].to_pylist())
        row = next(rows, None)
        while row is not None:
            name, out = create(folder, ".wacz")
            index, at = [], 0
            with out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < file_bytes:
                        member = zlib.compress(_record(row, date), 1, wbits=31)
                        data.write(member)
                        index.append(f"{at} {len(member)}\n")
                        at += len(member)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([len(index)], pa.int64())})
    return write


def stored_members(f) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of an open ZIP file begins, and its size, by the central directory."""
    size = f.size()
    f.seek(max(0, size - (1 << 16) - 22))
    tail = f.read()
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no central directory")
    count, length, at = struct.unpack_from("<H2I", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):  # the values are in the ZIP64 record, which a locator finds
        f.seek(size - len(tail) + end - 20)
        f.seek(struct.unpack("<4sIQI", f.read(20))[2])
        count, length, at = struct.unpack("<32x3Q", f.read(56))[0:3]
    f.seek(at)
    directory, members, p = f.read(length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, p + 10)
        packed, full, name, extra, comment = struct.unpack_from("<2I3H", directory, p + 20)
        begin, = struct.unpack_from("<I", directory, p + 42)
        q = p + 46 + name
        wide = iter(_zip64(directory[q:q + extra]))  # holds what doesn't fit above, in this order
        full, packed, begin = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, begin))
        if method == 0:
            f.seek(begin + 26)
            members[directory[p + 46:q].decode()] = begin + 30 + sum(struct.unpack("<2H", f.read(4))), full
        p = q + extra + comment
    return members


def _zip64(extra: bytes) -> tuple[int, ...]:
    p = 0
    while p + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, p)
        if kind == 1:
            return struct.unpack_from(f"<{size // 8}Q", extra, p + 4)
        p += 4 + size
    return ()


def _ranges(range_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for b in batches for x in b.column("file").to_pylist()):
            with open_input(name) as f:
                members = stored_members(f)
                at, size = members[INDEX]
                f.seek(at)
                ranges: list[tuple[int, list[int]]] = []
                for line in f.read(size).splitlines():
                    begin, length = map(int, line.split())
                    if not ranges or begin - ranges[-1][0] >= range_bytes:
                        ranges.append((begin, []))
                    ranges[-1][1].append(length)
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([name] * len(ranges), pa.string()),
                "first": pa.array([members[DATA][0] + r[0] for r in ranges], pa.int64()),
                "sizes": pa.array([r[1] for r in ranges], pa.list_(pa.int64()))})
    return find


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "")[1 + len(ID):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    told = int(http.rpartition(b"Content-Length: ")[2])
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "target_uri": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else _base32(hashlib.sha1(payload).digest()),
            "payload_bytes": told if revisit else len(payload)}


def _reader(payloads: bool):
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for b in batches for r in b.to_pylist()):
            with open_input(part["file"]) as f:
                f.seek(part["first"])
                data, rows = memoryview(f.read(sum(part["sizes"]))), []
            for end, size in zip(accumulate(part["sizes"]), part["sizes"]):
                rows.append(_parse(zlib.decompress(data[end - size:end], wbits=31)))
                if not payloads:
                    rows[-1]["payload"] = None
            yield pa.RecordBatch.from_pylist(rows, schema)
    return read
