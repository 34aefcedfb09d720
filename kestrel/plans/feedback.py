"""Reporting jobs on the feedback log: click totals, per-item and per-day
counts, top lists, active hours and month folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import expand_hours, utc_date, utc_hour
from kestrel.operators import relational as R
from kestrel.session import scratch_folder
from kestrel.sources.periods import month_label, read_periods, write_by_period
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_lines, write_lines

TOP_ITEMS = 100
LATEST_ROWS = 20
UPLOAD_SIZE = 1000


def _log(spark, data_dir, *cols):
    log = read_table(spark, data_dir, "feedback_log")
    return log.select(*cols) if cols else log


def clicks_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and click-weight sum per item."""
    out = R.sum_by_key(_log(spark, data_dir, "item_id", "clicks"), "item_id", "clicks", "clicks")
    return out.select("item_id", "rows", "clicks")


def click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global count, non-null count, sum and mean of click weights."""
    t = R.totals(_log(spark, data_dir, "clicks"), "clicks")
    return t.select("rows", "clicked", "total",
                    "mean")


def users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's users (all rows, sorted), distinct users, and the number
    of items on every row."""
    log = _log(spark, data_dir, "item_id", "user_id")
    per_item = R.group_values(log, "item_id", "user_id")
    # One scalar from a distributed count, added as a literal column.
    groups = log.select("item_id").distinct().count()
    return per_item.select("item_id", F.col("values").alias("users"),
                           F.col("distinct").alias("n_users"), F.lit(groups).cast("long").alias("groups"))


def top_items_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 items with the highest click-weight sum (ties by item id)."""
    sums = (_log(spark, data_dir, "item_id", "clicks").filter(F.col("clicks").isNotNull())
            .groupBy("item_id").agg(F.sum("clicks").alias("clicks")))
    top = R.top_k(sums, [F.round("clicks", 9).desc(), F.col("item_id").asc()], TOP_ITEMS)
    return top.select(F.col("rank").cast("int"), "item_id", "clicks")


def latest_feedback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest feedback rows in a repeatable order."""
    order = [F.col("logged_at").desc(), F.col("item_id").asc(), F.col("user_id").asc(),
             F.col("clicks").asc_nulls_last(), F.col("tag").asc_nulls_last()]
    top = R.first_n(_log(spark, data_dir), LATEST_ROWS, order)
    return top.select(F.col("position").cast("int"), "item_id", "user_id", "tag", "clicks", "logged_at")


def daily_item_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and clicks per item and UTC day."""
    log = _log(spark, data_dir, "item_id", "user_id", "clicks", "logged_at")
    return (log.groupBy("item_id", utc_date(F.col("logged_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                 F.sum("clicks").alias("clicks")))


def user_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour label from each user's first to last feedback hour of a day."""
    log = _log(spark, data_dir, "user_id", "logged_at")
    span = log.groupBy("user_id", utc_date(F.col("logged_at")).alias("day")).agg(
        F.min(utc_hour(F.col("logged_at"))).alias("a"), F.max(utc_hour(F.col("logged_at"))).alias("b"))
    return span.select("user_id", "day", F.explode(expand_hours(F.col("a"), F.col("b"))).alias("hour"))


def month_range_read(spark: SparkSession, data_dir: str, first: str = "2024-3",
                     last: str = "2024-4") -> DataFrame:
    """Store the log in year-month folders, then read back only the folders
    of the months ``first`` to ``last`` and count them."""
    root = scratch_folder(spark, "feedback_by_month")
    log = _log(spark, data_dir)
    schema = write_by_period(log.withColumn("month", month_label(F.col("logged_at"))), root, "month")
    got = read_periods(spark, root, "month", first, last, schema)
    return got.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum("clicks").alias("clicks"))


def item_upload_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's users, latest first, in numbered lists of 1,000. The lists
    are written as lines ``item<TAB>part<TAB>users`` and read back."""
    latest = _log(spark, data_dir, "item_id", "user_id", "logged_at").groupBy("item_id", "user_id") \
        .agg(F.max("logged_at").alias("seen"))
    lists = R.lists_in_parts(latest, "item_id", "user_id", [F.desc("seen"), F.asc("user_id")], UPLOAD_SIZE)
    root = scratch_folder(spark, "item_upload_lists")
    write_lines(lists.select(F.concat_ws("\t", "item_id", "part", F.array_join("values", ",")).alias("value")), root)
    field = F.split("value", "\t")
    return read_lines(spark, root).select(
        field[0].cast("long").alias("item_id"), field[1].cast("int").alias("part"),
        F.split(field[2], ",").cast("array<bigint>").alias("users")) \
        .select("item_id", "part", F.size("users").alias("n_users"), "users")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first week come back in each later week. Weeks
    start on Monday in UTC."""
    week = F.trunc(utc_date(F.col("logged_at")), "week")
    active = _log(spark, data_dir, "user_id", "logged_at").select("user_id", week.alias("week")).distinct()
    first = active.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    counts = first.groupBy("cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_later")) \
        .agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its own week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone) \
        .select("cohort", "weeks_later", "cohort_users", "active_users",
                (F.col("active_users") / F.col("cohort_users")).alias("rate"))
