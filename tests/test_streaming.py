"""Streaming counts equal the batch counts, and a restarted query neither
loses nor double counts what it already processed."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans.streams import streaming_word_count
from kestrel.session import scratch_folder
from kestrel.streaming.counts import (clicks_by_item, latest_result, run_complete, stream_files, user_sessions,
                                        word_counts)


def test_word_count_stream_equals_batch_across_restarts(spark):
    root = scratch_folder(spark, "stream_test")
    src = f"{root}/in"
    # Made-up lines arriving as three files, the last one after a restart.
    batches = [["a b  b", "c\ta"], ["b", ""], ["a a", "d"]]
    for k, lines in enumerate(batches[:2]):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.parquet(f"{src}/f{k}")
    schema = spark.read.parquet(f"{src}/f0").schema

    def run():
        lines = stream_files(spark, f"{src}/*", schema=schema)
        run_complete(word_counts(lines), f"{root}/out", f"{root}/ckpt")
        return {r["word"]: r["count"] for r in latest_result(spark, f"{root}/out").collect()}

    assert run() == {"a": 1, "b": 3, "c\ta": 1}
    spark.createDataFrame([(x,) for x in batches[2]], "value string").coalesce(1).write.parquet(f"{src}/f2")
    assert run() == {"a": 3, "b": 3, "c\ta": 1, "d": 1}
    assert run() == {"a": 3, "b": 3, "c\ta": 1, "d": 1}


def test_clicks_stream_equals_batch(spark):
    from support import data_dir
    from kestrel.plans.streams import streaming_clicks_per_item
    got = {r["item_id"]: tuple(r)[1:] for r in streaming_clicks_per_item(spark, data_dir()).collect()}
    log = spark.read.parquet(f"{data_dir()}/feedback_log.parquet")
    want = {r["item_id"]: r for r in clicks_by_item(log).collect()}
    assert got.keys() == want.keys()
    for item, (rows, clicks, last_seen) in got.items():
        assert (rows, last_seen) == (want[item]["rows"], want[item]["last_seen"])
        total = want[item]["clicks"]  # null if the item has no clicks; sums differ by the order of their rows
        assert clicks is None if total is None else clicks == pytest.approx(total, rel=1e-12)


def test_word_count_goes_on_when_a_file_arrives(spark, tmp_path):
    table = str(tmp_path / "messages.parquet")
    add = lambda *lines: spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1) \
        .write.mode("append").parquet(table)
    counts = lambda: {r["word"]: r["count"] for r in streaming_word_count(spark, str(tmp_path)).collect()}
    add("a b a")
    assert counts() == {"a": 2, "b": 1}
    first = next(tmp_path.glob("messages.parquet/*.parquet"))
    add("b c")
    first.unlink()  # a stream that started over would miss these words
    assert counts() == {"a": 2, "b": 2, "c": 1}
    assert counts() == {"a": 2, "b": 2, "c": 1}


def test_late_rows_join_sessions_after_a_restart(spark, tmp_path):
    folder, out, state = (f"{tmp_path}/{x}" for x in ("log", "out", "state"))

    def arrive(*rows):
        df = spark.createDataFrame([(1, u, c, f"2024-05-01 {t}") for u, t, c in rows], "item_id long, user_id long, clicks double, t string")
        df.select("item_id", "user_id", "clicks", F.to_timestamp("t").alias("logged_at")).coalesce(1).write.mode("append").parquet(folder)
        run_complete(user_sessions(stream_files(spark, folder)), out, state)
        return sorted((r["user_id"], f"{r['started_at']:%H:%M}", f"{r['ended_at']:%H:%M}", r["rows"], r["items"], r["clicks"])
                      for r in latest_result(spark, out).collect())

    assert arrive((1, "10:00:00", 1.0), (1, "10:50:00", 2.0), (2, "10:00:00", None), (2, "10:30:00", None)) == [
        (1, "10:00", "10:00", 1, 1, 1.0), (1, "10:50", "10:50", 1, 1, 2.0), (2, "10:00", "10:00", 1, 1, None),
        (2, "10:30", "10:30", 1, 1, None)]
    assert arrive((3, "23:00:00", 0.5), (1, "10:25:00", None))[0] == (1, "10:00", "10:50", 3, 1, 3.0)
