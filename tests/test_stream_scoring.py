"""Spam scores of a stream: each new message once, whatever happens between or within batches."""

import pathlib

import pytest
from pyspark.sql import functions as F

from kestrel.plans.streams import SCORED_FROM, score_new_messages, spam_stream_scoring
from kestrel.sources.tables import read_table
from kestrel.streaming.counts import stream_files
from support import data_dir, odd_dir

# Made-up messages.
SPAM, HAM = "spam\twin a free prize now", "ham\tsee you at lunch"


def write(spark, folder, first, count, day):
    rows = [(i, [SPAM, HAM, "", SPAM][i % 4]) for i in range(first, first + count)]
    spark.createDataFrame(rows, "msg_id long, line string") \
        .withColumn("received_at", F.to_timestamp(F.lit(f"{day}T00:00:00+00:00"))).coalesce(1) \
        .write.mode("append").parquet(folder)


def scores(spark, state):
    return {r["msg_id"]: r for r in spark.read.parquet(f"{state}/scores").collect()}, \
        spark.read.parquet(f"{state}/scores").count()


def test_a_restart_neither_loses_nor_repeats_a_message(spark, tmp_path):
    folder, state = f"{tmp_path}/messages", f"{tmp_path}/state"
    write(spark, folder, 0, 40, "2024-05-13")

    def run():
        score_new_messages(spark.read.parquet(folder), stream_files(spark, folder), state)

    run()  # nothing new yet
    write(spark, folder, 100, 8, "2024-05-14")
    write(spark, folder, 200, 8, "2024-05-20")
    run()
    first, count = scores(spark, state)
    assert count == 16 and set(first) == {*range(100, 108), *range(200, 208)}
    # As if the run had stopped after it wrote the last batch and before it took note of that.
    last = max((pathlib.Path(state) / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    write(spark, folder, 300, 4, "2024-05-21")
    run()
    again, count = scores(spark, state)
    assert count == 20 and {i: again[i] for i in first} == first
    assert all(r["predicted"] == r["y"] for r in again.values() if r["msg_id"] % 4 != 2)
    assert len({r["probability"] for i, r in again.items() if i % 4 in (0, 3)}) == 1


def test_without_past_messages(spark, tmp_path):
    write(spark, f"{tmp_path}/new", 0, 4, "2024-06-01")
    score_new_messages(spark.read.parquet(f"{tmp_path}/new"), stream_files(spark, f"{tmp_path}/new"), f"{tmp_path}/s")
    assert {(r["probability"], r["predicted"]) for r in scores(spark, f"{tmp_path}/s")[0].values()} == {(0.5, 0)}


def test_one_class_of_past_messages(spark, tmp_path):
    write(spark, f"{tmp_path}/new", 0, 4, "2024-06-01")
    past = spark.createDataFrame([(1, HAM), (2, HAM)], "msg_id long, line string") \
        .withColumn("received_at", F.to_timestamp(F.lit("2024-01-01T00:00:00+00:00")))
    score_new_messages(past, stream_files(spark, f"{tmp_path}/new"), f"{tmp_path}/s")
    assert {r["predicted"] for r in scores(spark, f"{tmp_path}/s")[0].values()} == {0}


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_later_messages_of_the_table(spark, folder):
    start = F.to_timestamp(F.lit(SCORED_FROM))
    table = read_table(spark, folder, "messages")
    got = spam_stream_scoring(spark, folder)
    assert sorted(r["msg_id"] for r in got.collect()) == \
        sorted(r["msg_id"] for r in table.where(F.col("received_at") >= start).collect())
    right = got.agg(F.avg((F.col("predicted") == F.col("y")).cast("int")), F.avg("y")).first()
    assert right[0] >= max(right[1], 1 - right[1])
