"""URL filters as a sort-merge range join.

Turning a host's labels round ("news.example.net" to "net.example.news.")
puts all hosts below a rule's host into one interval of the sorted keys. URLs
and rule intervals are dealt out by key ranges and sorted; one sweep over each
range keeps the stack of rules that hold at its place.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICTS = "page_id long, host string, path string, rule string, verdict string"


def url_host(url) -> F.Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sample: int = 20_000) -> DataFrame:
    """The verdict on each row's ``url``: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all hosts below it where the URL's path
    starts with the rule's; the longest host and path together wins, then the longer host, then the verdict that
    sorts last (block). Without a fitting rule, or without a host, the verdict is ``default`` and the rule null.
    Rules with a null or empty host fit nothing. About ``sample`` keys set the ranges; they change no result.
    """
    spark = pages.sparkSession
    url = F.col("url")
    pages = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")) \
        .withColumn("key", host_key("host"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, pages.count() // sample)
    picked = sorted(r["key"] for r in pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
                    .select("key").limit(4 * sample).collect())
    bounds = [picked[i * len(picked) // parts] for i in range(1, parts)] if picked else []
    rules = rules.where("host != ''").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict") \
        .withColumn("key", host_key(F.lower("host")))
    schema = "range int, key string, is_url int, page_id long, host string, path string, verdict string"
    events = pages.withColumn("verdict", F.lit(None).cast("string")).withColumn("is_url", F.lit(1)).unionByName(
        rules.withColumn("page_id", F.lit(None).cast("long")).withColumn("is_url", F.lit(0)))
    dealt = events.select("key", "is_url", "page_id", "host", "path", "verdict").mapInArrow(_ranges(bounds), schema)
    return dealt.repartition(parts, "range").sortWithinPartitions("range", "key", "is_url") \
        .mapInArrow(_sweep(default), VERDICTS)


def _ranges(bounds: list[str]):
    """Adds the key range. Rules go to every range that they reach; a host that fills whole ranges by itself has
    its URLs spread over them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, urls = batch.column("key").to_pylist(), batch.column("is_url").to_pylist()
            spans: dict[tuple[str, int], tuple[int, int]] = {}
            row, to = [], []
            for i, at in enumerate(zip(keys, urls)):
                if at not in spans:
                    key, is_url = at
                    last = bisect_right(bounds, key if is_url else key + "\U0010ffff")
                    spans[at] = bisect_left(bounds, key), last
                first, last = spans[at]
                reach = [first + i % (last - first + 1)] if at[1] else range(first, last + 1)
                row += [i] * len(reach)
                to += reach
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), *batch.take(pa.array(row, pa.int64())).columns],
                                             ["range", *batch.schema.names])
    return deal


def _sweep(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, list[tuple]]] = []  # nested hosts, each with its rules
        at = None
        for batch in batches:
            found = []
            for part, key, is_url, page_id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    stack, at = [], part
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((len(host) + len(path), len(host), verdict, host, path))
                    continue
                best = max((r for _, rules in stack for r in rules if path.startswith(r[4])), default=None)
                found.append((page_id, host, path, best and best[3] + best[4], best[2] if best else default))
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 4])],
                                             ["page_id", "host", "path", "rule", "verdict"])
    return sweep
