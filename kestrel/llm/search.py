"""Ranked lexical search: every query's best documents among all.

Each task inverts its own run of documents, for the queries' terms only. A
query first sums its short lists into accumulators, term by term. These then
act as one more list beside the long ones, document by document: blocks of
documents whose highest possible score is too low are skipped, and so is the
rest of a document that falls behind.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import ALPHANUMERIC, LOWER, find_words, text_bytes, text_slices
from kestrel.session import scratch_folder

NO_ID = np.iinfo(np.int64).max  # sorts after every id


class Queries(NamedTuple):
    """Queries by number: the terms of number ``i`` are ``terms[start[i]:start[i + 1]]``, places in ``known``."""

    known: np.ndarray
    start: np.ndarray
    terms: np.ndarray


class Statistics(NamedTuple):
    """The documents with a term, all their terms, and each known term's weight."""

    documents: int
    terms: int
    weight: np.ndarray


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = 50, block_terms: int = 1 << 18) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item of ``queries`` its ``count`` best rows of ``docs``.

    Both tables have a ``text``, whose terms are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case. The score is a BM25 in whole numbers (k1 2, b 0.5), over each of the item's terms once. Documents
    without any of them are left out; equal scores rank by ``doc_id``, null last. Null and empty texts have no terms.
    Rows of ``docs`` that repeat an id rank as documents of their own; rows of ``queries`` that do are one item with
    the terms of all. Queries are answered in blocks of about ``block_terms`` terms, each in two passes over ``docs``.
    """
    spark, item_type = docs.sparkSession, queries.schema["item_id"].dataType
    folder, docs = scratch_folder(spark, "search"), docs.select("doc_id", "text")
    stored = queries.select(F.col("item_id").cast("string").alias("item_id"), "text") \
        .mapInArrow(_query_terms, "item_id string, n long, terms binary")
    stored.write.parquet(folder)
    stored = spark.read.schema(stored.schema).parquet(folder)
    blocks = -(-(stored.agg(F.sum("n")).first()[0] or 0) // block_terms)
    answers = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = stored.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            answers = answers.unionByName(_answers(docs, rows, count))
    return answers.withColumn("item_id", F.col("item_id").cast(item_type))


def _answers(docs: DataFrame, rows: list, count: int) -> DataFrame:
    """The best documents of one block's queries."""
    spark, items = docs.sparkSession, {}
    for r in rows:
        items.setdefault(r["item_id"], []).append(np.frombuffer(r["terms"], np.uint64))
    terms = [np.unique(np.concatenate(t)) for t in items.values()]
    known, places = np.unique(np.concatenate(terms), return_inverse=True)
    queries = Queries(known, np.cumsum([0, *map(len, terms)]), places)
    sent = spark.sparkContext.broadcast(queries)
    sums = docs.mapInArrow(_counter(sent), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in sums}
    n = found.get(-1, 0)
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(known))]
    statistics = spark.sparkContext.broadcast(Statistics(n, found.get(-2, 0), np.array(weight, np.int64)))
    best = docs.mapInArrow(_finder(sent, statistics, count), "item int, doc_id long, score long")
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([*enumerate(items)], "item int, item_id string")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= count) \
        .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_slices(batch, "text"):
            part = batch.slice(first, last - first)
            data, offsets = text_bytes(part.column("text"))
            words = find_words(LOWER[data], offsets, ALPHANUMERIC)
            edges = np.searchsorted(words.row, np.arange(len(part) + 1))
            terms = [np.unique(words.hash[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), pa.array([len(t) for t in terms], pa.int64()),
                 pa.array([t.tobytes() for t in terms], pa.binary())], ["item_id", "n", "terms"])


def term_counts(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and its known ones: rows, places in ``known``, and how often each occurs."""
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    found = known[at] == words.hash
    key, times = np.unique(words.row[found] * len(known) + at[found], return_counts=True)
    return np.bincount(words.row, minlength=len(column)), key // len(known), key % len(known), times


def _counter(queries):
    """In how many texts of the task each known term stands; -1 counts texts with a term, and -2 all terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value.known
        sums, texts, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for first, last in text_slices(batch, "text"):
                size, _, term, _ = term_counts(batch.column("text")[first:last], known)
                sums += np.bincount(term, minlength=len(known))
                texts, terms = texts + np.count_nonzero(size), terms + size.sum()
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], some), pa.int32()),
                                          pa.array(np.append([terms, texts], sums[some]), pa.int64())], ["term", "n"])
    return count


def _finder(queries, statistics, count: int, most: int = 1 << 21):
    """The task's best documents of every query, found in runs of about ``most`` postings."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, s = queries.value, statistics.value
        best = [Best(count) for _ in q.start[1:]]
        ids, run, docs, postings = [], [], 0, 0

        def search() -> None:
            nonlocal docs, postings
            if postings:
                lists = Postings(*map(np.concatenate, zip(*run)), docs, len(q.known))
                whole = np.concatenate(ids)
                for i, top in enumerate(best):
                    lists.search(q.terms[q.start[i]:q.start[i + 1]], whole, top)
            ids.clear(), run.clear()
            docs = postings = 0

        for batch in batches:
            doc_id = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for first, last in text_slices(batch, "text"):
                size, row, term, times = term_counts(batch.column("text")[first:last], q.known)
                length = 50 + 50 * size * s.documents // max(1, s.terms)  # 100 for a text of average length
                score = s.weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                run.append((row + docs, term, score))
                ids.append(doc_id[first:last])
                docs, postings = docs + last - first, postings + len(row)
                if postings >= most:
                    search()
        search()
        item = np.repeat(np.arange(len(best)), [len(b.score) for b in best])
        doc_id = np.concatenate([b.doc_id for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc_id, mask=doc_id == NO_ID),
             pa.array(np.concatenate([b.score for b in best]))], ["item", "doc_id", "score"])
    return find


class Best:
    """The ``count`` best documents so far, by falling score, then rising id."""

    def __init__(self, count: int):
        self.count = count
        self.doc_id, self.score = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to come in; with an equal one it still may, by its id."""
        return int(self.score[-1]) if len(self.score) == self.count else 1

    def add(self, doc_id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least
        doc_id, score = np.append(self.doc_id, doc_id[good]), np.append(self.score, score[good])
        order = np.lexsort((doc_id, -score))[:self.count]
        self.doc_id, self.score = doc_id[order], score[order]


class Postings:
    """A run of documents by term: each term's documents in order, with what the term adds to their scores."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int, terms: int, block: int = 128,
                 few: int = 16):
        order = np.argsort(term, kind="stable")
        self.doc, self.value, self.docs, self.block = doc[order], value[order], docs, block
        self.start = np.searchsorted(term[order], np.arange(terms + 1))
        self.long = np.diff(self.start) * few > docs
        # The highest value of each long list in every block of documents.
        self.line = np.cumsum(self.long) - 1
        self.tops = np.zeros((int(self.long.sum()), -(-docs // block)), np.int64)
        own = self.long[term]
        np.maximum.at(self.tops, (self.line[term[own]], doc[own] // block), value[own])

    def search(self, terms: np.ndarray, doc_id: np.ndarray, best: Best, window: int = 32) -> None:
        """Add to ``best`` what this run has for a query."""
        short, long = terms[~self.long[terms]], terms[self.long[terms]]
        size = self.start[short + 1] - self.start[short]
        at = np.arange(size.sum()) + np.repeat(self.start[short] - np.cumsum(size) + size, size)
        sums = np.zeros(self.docs, np.int64)
        np.add.at(sums, self.doc[at], self.value[at])
        tops = self.tops[self.line[long]]
        order = np.argsort(-tops.max(1, initial=0))
        long, tops = long[order], tops[order]
        # rest[i]: the most that the long lists from the i-th on can add in each block.
        rest = np.zeros((len(long) + 1, self.tops.shape[1]), np.int64)
        rest[:-1] = np.cumsum(tops[::-1], 0)[::-1]
        highest = np.maximum.reduceat(sums, np.arange(0, self.docs, self.block)) + rest[0]
        for first in range(0, len(highest), window):
            live = first + np.flatnonzero(highest[first:first + window] >= best.least)
            doc = (live[:, None] * self.block + np.arange(self.block)).ravel()
            doc = doc[doc < self.docs]
            score = sums[doc]
            for i, term in enumerate(long):
                good = score + rest[i][doc // self.block] >= best.least
                doc, score = doc[good], score[good]
                if not len(doc):
                    break
                score = score + self._values(term, doc)
            best.add(doc_id[doc], score)

    def _values(self, term: int, doc: np.ndarray) -> np.ndarray:
        own = slice(self.start[term], self.start[term + 1])
        at = np.minimum(np.searchsorted(self.doc[own], doc), own.stop - own.start - 1)
        return np.where(self.doc[own][at] == doc, self.value[own][at], 0)
