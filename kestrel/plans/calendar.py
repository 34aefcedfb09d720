"""Calendar jobs on campaigns and daily site statistics: key splitting,
strict date normalization, Monday-based weeks, and week and month ranges
expanded into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import dates as D
from kestrel.sources.tables import read_table


def _campaigns(spark, data_dir, *cols):
    return read_table(spark, data_dir, "campaigns").select("campaign_id", *cols)


def campaign_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``start_end_token`` keys into parts and rebuild the date prefix."""
    key = F.col("campaign_key")
    start = F.split_part(key, F.lit("_"), F.lit(1))
    end = F.split_part(key, F.lit("_"), F.lit(2))
    # Everything after the second separator, separators included.
    token = F.regexp_extract(key, r"^[^_]*_[^_]*_(.*)$", 1)
    return _campaigns(spark, data_dir, "campaign_key").select(
        "campaign_id", start.alias("start_part"), end.alias("end_part"), token.alias("token"),
        F.concat_ws("_", start, end).alias("prefix"))


def campaign_dates_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start dates parsed padded or not, invalid dates null, as ``yyyy-MM-dd``."""
    d = D.parse_date(F.col("start_day"))
    return _campaigns(spark, data_dir, "start_day").select(
        "campaign_id", d.alias("start_date"), F.date_format(d, "yyyy-MM-dd").alias("start_text"))


def campaign_start_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-based week number, week-year and weeks in that year of each start."""
    d = D.parse_date(F.col("start_day"))
    wy, w = D.week_of(d)
    return _campaigns(spark, data_dir, "start_day").select(
        "campaign_id", wy.cast("int").alias("week_year"), w.alias("week"),
        D.weeks_in_year(wy).alias("weeks_in_year"),
        F.when(d.isNotNull(), F.concat_ws("-", wy.cast("string"), w.cast("string"))).alias("label"))


def campaign_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign and week of its week range, across years."""
    return _campaigns(spark, data_dir, "start_week", "end_week").select(
        "campaign_id", F.explode(D.expand_weeks(F.col("start_week"), F.col("end_week"))).alias("label"))


def campaign_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign and month of its month range, across years."""
    return _campaigns(spark, data_dir, "start_month", "end_month").select(
        "campaign_id", F.explode(D.expand_months(F.col("start_month"), F.col("end_month"))).alias("label"))


def site_stats_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statistics line's date and the day before it, as ``yyyy_MM_dd``."""
    logdate = F.split_part(F.col("value"), F.lit("|"), F.lit(1))
    return read_table(spark, data_dir, "site_stats").select(
        "line_no", logdate.alias("logdate"),
        D.previous_day(logdate, "yyyy_MM_dd", r"^\d{4}_\d{2}_\d{2}$").alias("previous_day"))
