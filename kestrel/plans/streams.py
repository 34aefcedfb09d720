"""Streaming jobs, which keep their state in a checkpoint folder: running word
counts over message lines and click totals per item, each emitting its complete
result on every trigger, and spam scores of new messages, appended once each."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.models.classify import fit_text_classifier
from kestrel.plans.messages import parse_messages
from kestrel.session import state_folder
from kestrel.sources import fs
from kestrel.sources.tables import read_table, table_path, table_signature
from kestrel.streaming.counts import clicks_by_item, latest_result, run_complete, stream_files, user_sessions, word_counts
from kestrel.streaming.scoring import append_rows, appended_rows, saved_pipeline

# New files taken per micro-batch: each trigger rewrites the complete
# result, so few large triggers beat many small ones.
FILES_PER_TRIGGER = 100


def _table_stream(spark: SparkSession, data_dir: str, name: str):
    """Stream a table stored either as a folder of files or as one file."""
    path = table_path(data_dir, name)
    if fs.is_folder(spark, path):
        return stream_files(spark, path, max_files=FILES_PER_TRIGGER)
    return stream_files(spark, data_dir, name_glob=f"{name}.parquet", max_files=FILES_PER_TRIGGER)


def _input(spark: SparkSession, data_dir: str, name: str):
    """What a stream's checkpoint belongs to. A folder gains files, which the
    stream takes up where it stopped; a single file can only be replaced."""
    path = table_path(data_dir, name)
    return path if fs.is_folder(spark, path) else table_signature(spark, data_dir, name)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every space-separated word of the message lines."""
    state = state_folder(spark, "streaming_word_count", _input(spark, data_dir, "messages"))
    lines = _table_stream(spark, data_dir, "messages").select(F.col("line").alias("value"))
    run_complete(word_counts(lines), f"{state}/result", f"{state}/checkpoint")
    out = latest_result(spark, f"{state}/result")
    return out if out is not None else spark.createDataFrame([], "word string, count bigint")


def streaming_clicks_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rows, click sums and last event time per item."""
    state = state_folder(spark, "streaming_clicks_per_item", _input(spark, data_dir, "feedback_log"))
    log = _table_stream(spark, data_dir, "feedback_log").select("item_id", "clicks", "logged_at")
    run_complete(clicks_by_item(log), f"{state}/result", f"{state}/checkpoint")
    out = latest_result(spark, f"{state}/result")
    if out is None:
        out = spark.createDataFrame([], "item_id bigint, rows bigint, clicks double, last_seen timestamp")
    return out.select("item_id", "rows", "clicks", "last_seen")


def streaming_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feedback log, read as a stream, cut into user sessions."""
    state = state_folder(spark, "streaming_user_sessions", _input(spark, data_dir, "feedback_log"))
    log = _table_stream(spark, data_dir, "feedback_log").select("item_id", "user_id", "clicks", "logged_at")
    run_complete(user_sessions(log), f"{state}/result", f"{state}/checkpoint")
    out = latest_result(spark, f"{state}/result")
    return out if out is not None else spark.createDataFrame(
        [], "user_id bigint, started_at timestamp, ended_at timestamp, rows bigint, items bigint, clicks double")


#: From this instant on, messages are new: they are scored, and none of them teaches the model.
SCORED_FROM = "2024-05-14T00:00:00+00:00"


def spam_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new message's probability of being spam.

    The model is trained on past messages once, saved, and loaded again to
    score new ones as a stream. Without past messages each gets 0.5."""
    state = state_folder(spark, "spam_stream_scoring", _input(spark, data_dir, "messages"), SCORED_FROM)
    stream = _table_stream(spark, data_dir, "messages")
    score_new_messages(read_table(spark, data_dir, "messages"), stream, state)
    return appended_rows(spark, f"{state}/scores", "msg_id bigint, y int, probability double, predicted int")


def score_new_messages(past: DataFrame, stream: DataFrame, state: str) -> None:
    """Score the new messages of ``stream`` into ``state/scores``, with a model of the past ones of ``past``."""
    start = F.to_timestamp(F.lit(SCORED_FROM))
    tokens = T.clean_tokens(T.tokenize(F.col("text"))).alias("tokens")
    train = parse_messages(past.where(F.col("received_at") < start)).select("y", tokens)
    new = parse_messages(stream.where(F.col("received_at") >= start)).select("msg_id", "y", tokens)
    spam = F.lit(0.5)
    if not train.isEmpty():
        model = saved_pipeline(past.sparkSession, f"{state}/model", lambda: fit_text_classifier(train, "tokens", "y"))
        new, spam = model.transform(new), vector_to_array("probability")[1]
    append_rows(new.select("msg_id", "y", spam.alias("probability"), (spam > 0.5).cast("int").alias("predicted")),
                f"{state}/scores", f"{state}/checkpoint")
