"""N-gram Jaccard join by vertical partitioning.

The global order of all shingles (that of their hashes) is cut into fragments.
Each fragment is counted by itself, and the counts are summed: first per text,
to drop texts with too many shingles of their own to be like any other, then
per candidate pair, to give its exact overlap. Equal texts count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import LOWER, SPACED, find_words, mix, text_bytes, text_slices, window_hashes
from kestrel.operators.components import connected_components
from kestrel.session import scratch_folder

SETS = "doc_id long, n_shingles long, class long"
SEGMENTS = "id long, n long, fragment int, shingles array<long>"


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 3, similarity: float = 0.9) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Texts link when their sets of distinct shingles (``shingle_words`` words,
    A-Z in lower case; the whole sequence of a shorter text) have a Jaccard
    similarity of at least ``similarity``, taken in whole percent. A component
    is named for its smallest ``doc_id``. Null and empty texts, and texts of
    white space, have no shingles and link with nothing. Rows that repeat an
    id link by their texts; a null id stays its own, null component.
    """
    spark, percent = docs.sparkSession, round(100 * similarity)
    folder = scratch_folder(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(_class_rows(shingle_words), SETS), "sets")
    classes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(F.col("class").alias("id")) \
        .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n"))
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.mapInArrow(_fragment_rows(shingle_words, fragments), "fragment int, hashes binary, owners binary,"
                                                                   " classes binary") \
        .repartition(fragments, "fragment").sortWithinPartitions("fragment") \
        .mapInArrow(_own_shingles(fragments), "bucket int, ids binary, own binary") \
        .repartition(fragments, "bucket").sortWithinPartitions("bucket").mapInArrow(_summed, "id long, own long")
    # A text that shares less than the share asked for with all others together links with none.
    alike = stored(classes.join(own, "id", "left").where(f"100 * (n - coalesce(own, 0)) >= {percent} * n")
                   .select("id", "first_doc", "n"), "alike")
    docs = _sifted(docs, alike)
    segments = stored(docs.join(alike, docs["doc_id"] == alike["first_doc"]).select("id", "text", "n")
                      .mapInArrow(_segments(shingle_words), SEGMENTS).where("size(shingles) > 0")
                      .dropDuplicates(["id", "fragment"]), "segments")
    keys = stored(_keys(segments, percent), "keys")
    links = stored(_linked(_with_first(keys, percent), segments, percent), "links")
    # Most groups hang together by now. What is left are pairs across components that share a key.
    part = connected_components(links)
    keys = keys.join(part.withColumnRenamed("vertex", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    more = stored(_linked(_across(keys, percent), segments, percent), "more")
    joined = connected_components(links.unionByName(more))
    # Classes without a link, most of them, are named by their own first document.
    linked = stored(joined.join(classes, joined["vertex"] == classes["id"]).select("id", "component", "first_doc"), "linked")
    names = linked.groupBy("component").agg(F.min("first_doc").alias("name"))
    named = classes.join(linked.join(names, "component").select("id", "name"), "id", "left") \
        .select(F.col("id").alias("class"), F.coalesce("name", "first_doc").alias("name"))
    return _named(sets, stored(named, "named"))


def _sifted(docs: DataFrame, alike: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``docs`` without most of those that the join with ``alike`` would drop, so that their texts aren't shuffled.
    The bitmap of hashed ids takes 8 MB at most; among very many ids it lets more texts pass, but never drops one
    that is needed."""
    place = lambda name: (F.pmod(F.xxhash64(name), F.lit(bits)) + 1).alias("place")
    bitmaps = alike.select(place("first_doc")).groupBy(F.bitmap_bucket_number("place").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("place", place("doc_id")).withColumn("bucket", F.bitmap_bucket_number("place")) \
        .join(F.broadcast(bitmaps), "bucket").where(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0) \
        .select("doc_id", "text")


def _named(sets: DataFrame, named: DataFrame) -> DataFrame:
    name = F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id"))
    return sets.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), name).alias("component_id"))


def _keys(segments: DataFrame, percent: int) -> DataFrame:
    """Each text's rarest shingles, so many that texts which link have one in common. ``place`` counts the rarer
    ones before a key, and ``own`` those that no other text has."""
    every = segments.select("id", "n", F.explode("shingles").alias("key"))
    text = Window.partitionBy("id")
    return every.join(every.groupBy("key").agg(F.count("*").alias("texts")), "key") \
        .withColumn("place", F.row_number().over(text.orderBy("texts", "key")) - 1) \
        .withColumn("own", F.sum((F.col("texts") == 1).cast("long")).over(text)) \
        .where(f"texts > 1 AND 100 * (n - place) >= {percent} * n").select("id", "n", "own", "key", "place")


def _may_link(percent: int) -> str:
    """Whether texts x and y can overlap enough if this key is the rarest that they share."""
    return f"{100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)"


def _with_first(keys: DataFrame, percent: int) -> DataFrame:
    """Each text with the most ordinary one that has the same key: as many pairs as texts, however large a group."""
    first = keys.groupBy("key").agg(F.min(F.struct("own", "id", "n", "place")).alias("f"), F.count("*").alias("texts")) \
        .where("texts > 1").select("key", "f.*")
    return keys.alias("x").join(first.alias("y"), "key").where("x.id != y.id").where(_may_link(percent)) \
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def _across(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of different components that share a key. Texts of one size and component are a cell, and
    cells are paired before texts, so a large component costs no more than a small one."""
    cells = keys.groupBy("key", "component", "n").agg(F.min("place").alias("place"))
    several = cells.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    cells = cells.join(several, "key")
    pairs = cells.alias("x").join(cells.alias("y"), "key").where("x.component < y.component") \
        .where(_may_link(percent)) \
        .select("key", F.col("x.component").alias("cx"), F.col("x.n").alias("nx"),
                F.col("y.component").alias("cy"), F.col("y.n").alias("ny"))
    x, y = keys.alias("x"), keys.alias("y")
    return pairs.alias("p").join(x, F.expr("x.key = p.key AND x.component = p.cx AND x.n = p.nx")) \
        .join(y, F.expr("y.key = p.key AND y.component = p.cy AND y.n = p.ny")).where(_may_link(percent)) \
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs that are alike enough: overlaps are counted fragment by fragment and summed."""
    x = segments.select(F.col("id").alias("a"), F.col("n").alias("na"), "fragment", F.col("shingles").alias("sa"))
    y = segments.select(F.col("id").alias("b"), F.col("n").alias("nb"), "fragment", F.col("shingles").alias("sb"))
    return pairs.join(x, "a").join(y, ["b", "fragment"]) \
        .select("a", "b", "na", "nb", F.size(F.array_intersect("sa", "sb")).alias("common")) \
        .groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common")) \
        .where(f"{100 + percent} * common >= {percent} * (na + nb)").select("a", "b")


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles, as (row, hash) in the order of the hashes."""
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets, SPACED)
    row, hashes = [], []
    whole = window_hashes(words.hash, size)
    at = np.flatnonzero(words.row[:len(whole)] == words.row[size - 1:]) if len(whole) else np.empty(0, int)
    row.append(words.row[at])
    hashes.append(whole[at])
    count = np.bincount(words.row, minlength=len(column))
    first = np.cumsum(count) - count
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            row.append(short)
            hashes.append(window_hashes(words.hash, n)[first[short]])
    row, hashes = np.concatenate(row), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def set_classes(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each text's whole set."""
    out = np.zeros(rows, np.uint64)
    np.add.at(out, row, mix(hashes ^ np.uint64(0xD6E8FEB86659FD93)))
    return mix(out)


def _class_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                row, hashes = shingle_sets(batch.column("text")[first:last], size)
                n = np.bincount(row, minlength=last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last].cast(pa.int64()), pa.array(n, pa.int64()),
                     pa.array(set_classes(row, hashes, last - first).view(np.int64))], ["doc_id", "n_shingles", "class"])
    return rows


def _fragment_rows(size: int, fragments: int):
    """Per slice and fragment: 32 bits of every shingle's hash, and the class that has it, or 0 if several do.

    Shingles that agree in these bits seem shared; that can keep a text as a candidate but never drop one.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                row, hashes = shingle_sets(batch.column("text")[first:last], size)
                classes, owner = np.unique(set_classes(row, hashes, last - first), return_inverse=True)
                owner = owner[row].astype(np.uint32) + np.uint32(1)
                starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, int)
                if not len(starts):
                    continue
                single = np.minimum.reduceat(owner, starts) == np.maximum.reduceat(owner, starts)
                owner, hashes = np.where(single, owner[starts], 0), hashes[starts]
                part = ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                edges = np.searchsorted(part, np.arange(fragments + 1))
                kind, out = np.uint16 if len(classes) < 1 << 16 else np.uint32, []
                low = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
                for f, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        used, local = np.unique(owner[a:b], return_inverse=True)
                        out.append((f, low[a:b].tobytes(), local.astype(kind).tobytes(),
                                    np.append(np.uint64(0), classes)[used].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int32(), *[pa.binary()] * 3])], ["fragment", "hashes", "owners", "classes"])
    return rows


def _own_shingles(buckets: int):
    """Per fragment, how many shingles only one class has; a row for each bucket of classes, not for each class."""
    def count(rows: list[dict]) -> pa.RecordBatch:
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint32) for r in rows])
        owner = np.concatenate([np.frombuffer(r["classes"], np.uint64)[np.frombuffer(
            r["owners"], np.uint16 if len(r["owners"]) * 2 == len(r["hashes"]) else np.uint32)] for r in rows])
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        low, high = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
        classes, own = np.unique(low[(low == high) & (low > 0)], return_counts=True)
        bucket = (classes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        classes, own, edges = classes[order], own[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        out = [(i, classes[a:b].tobytes(), own[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate(
            (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "ids", "own"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            if rows and row["fragment"] != rows[0]["fragment"]:
                yield count(rows)
                rows = []
            rows.append(row)
        if rows:
            yield count(rows)
    return fragments


def _summed(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The sums over all fragments, folded whenever ``most`` counts have come together."""
    def folded(rows: list[tuple]) -> tuple:
        ids, at = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
        return ids, np.bincount(at, np.concatenate([r[1] for r in rows])).astype(np.int64)

    rows, size, bucket = [], 0, None
    for row in (r for b in batches for i in range(0, len(b), 64) for r in b[i:i + 64].to_pylist()):
        if rows and (row["bucket"] != bucket or size > most):
            rows = [folded(rows)]
            size = 0
            if row["bucket"] != bucket:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows.pop()], ["id", "own"])
        bucket = row["bucket"]
        rows.append((np.frombuffer(row["ids"], np.int64), np.frombuffer(row["own"], np.int64)))
        size += len(rows[-1][0])
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in folded(rows)], ["id", "own"])


def _segments(size: int, fragments: int = 8):
    """Each text's shingles by fragment."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                row, hashes = shingle_sets(batch.column("text")[first:last], size)
                # Of documents that share an id, only the one with the text that is meant.
                wanted = set_classes(row, hashes, last - first).view(np.int64) == batch.column("id")[first:last].to_numpy()
                row, hashes = row[wanted[row]], hashes[wanted[row]]
                order = np.argsort(row, kind="stable")
                row, hashes = row[order], hashes[order]
                part = (hashes >> np.uint64(61)).astype(np.int64)
                edges = np.searchsorted(row * fragments + part, np.arange((last - first) * fragments + 1))
                each = pa.array(np.repeat(np.arange(first, last), fragments))
                repeat = lambda name: batch.column(name).take(each)
                yield pa.RecordBatch.from_arrays(
                    [repeat("id"), repeat("n"), pa.array(np.tile(np.arange(fragments), last - first), pa.int32()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["id", "n", "fragment", "shingles"])
    return rows
