"""Jobs on what ad campaigns delivered, from their export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_date
from kestrel.functions.udfs import means_by_key
from kestrel.session import scratch_folder, small_files
from kestrel.sources.deliveries import load_delivery, stored_rows
from kestrel.sources.export import export_search_index, read_bulk_summary, write_bulk_files, write_partitioned
from kestrel.sources.tables import read_table

#: The action that each counted column of the delivery report sums.
ACTIONS = {"impressions": "imp", "clicks": "clk", "conversions": "conv"}
#: The columns of an index document.
EXPORT_COLUMNS = ["campaign_id", "std_time", "std_brand", "action", "offset", "std_cnt", "batch_no"]
INDEX_PREFIX = "campaign_std"
#: The first delivery ends before the one batch number, the second begins with the other; between them batches come twice.
FIRST_DELIVERY_BEFORE, SECOND_DELIVERY_FROM = "b20240514", "b20240501"


def campaign_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign delivered, and how much of it on the days that its
    key books. Rows are first summed by campaign and day, so that the booked
    range is tested on day totals, and a busy campaign is no more than its days."""
    day = r"^\d{4}-\d{2}-\d{2}$"
    part = lambda i: parse_date(F.split_part("campaign_key", F.lit("_"), F.lit(i)), "yyyy-MM-dd", day)
    booked = read_table(spark, data_dir, "campaigns").select("campaign_id", part(1).alias("start_date"), part(2).alias("end_date"))
    count = F.coalesce("std_cnt", F.lit(0))
    days = read_table(spark, data_dir, "export_rows").groupBy("campaign_id", F.substring("std_time", 1, 8).alias("day")).agg(
        *[F.sum(F.when(F.col("action") == a, count).otherwise(0)).alias(name) for name, a in ACTIONS.items()],
        F.sum(count).alias("delivered"))
    in_flight = parse_date(F.col("day"), "yyyyMMdd", r"^\d{8}$").between(F.col("start_date"), F.col("end_date"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return booked.join(days, "campaign_id", "full").groupBy("campaign_id").agg(
        F.first("start_date").alias("start_date"), F.first("end_date").alias("end_date"),
        *[total(F.col(c)).alias(c) for c in (*ACTIONS, "delivered")],
        total(F.when(in_flight, F.col("delivered"))).alias("in_flight")) \
        .withColumn("click_rate", F.try_divide("clicks", "impressions"))


def campaign_typical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and geometric mean of the counts per campaign and action, by
    user aggregates called from SQL."""
    read_table(spark, data_dir, "export_rows").select("campaign_id", "action", "std_cnt").createOrReplaceTempView("exported_counts")
    return means_by_key(spark, "exported_counts", ["campaign_id", "action"], "std_cnt")


def campaign_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the export rows out in campaign folders, write each folder as bulk
    files of its own search index, and sum up what was written."""
    root = scratch_folder(spark, "campaign_index_export")
    schema = write_partitioned(read_table(spark, data_dir, "export_rows"), f"{root}/folders", "campaign_id")
    export_search_index(spark, f"{root}/folders", "campaign_id", INDEX_PREFIX, EXPORT_COLUMNS, f"{root}/bulk",
                        routing="offset", schema=schema)
    return read_bulk_summary(spark, f"{root}/bulk").select("index", "documents", "routings", "cnt_sum")


def export_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping deliveries of export batches one after the other,
    and write anew only the indexes of campaigns that the second one touches."""
    rows, batch, root = read_table(spark, data_dir, "export_rows"), F.col("batch_no"), scratch_folder(spark, "export_index_refresh")
    second = rows.where(batch >= SECOND_DELIVERY_FROM)
    load_delivery(rows.where(batch < FIRST_DELIVERY_BEFORE), f"{root}/store", "campaign_id", "batch_no")
    load_delivery(second, f"{root}/store", "campaign_id", "batch_no")
    stored = stored_rows(spark, f"{root}/store", rows, "batch_no")
    touched = second.select("campaign_id").distinct()
    with small_files(spark):
        # A campaign's rows lie in a file of each delivery: brought together, they become one bulk file.
        write_bulk_files(stored.join(touched, "campaign_id", "left_semi").hint("rebalance", "campaign_id"), "campaign_id",
                         INDEX_PREFIX, EXPORT_COLUMNS, f"{root}/bulk", routing="offset")
        # Summed up here, while the settings hold.
        totals = stored.groupBy("campaign_id").agg(F.count("*").alias("rows"), F.count_distinct("batch_no").alias("batches"),
                                                   F.sum("std_cnt").alias("cnt_sum")).checkpoint()
    return totals.join(touched.withColumn("refreshed", F.lit(True)), "campaign_id", "left").fillna(False, "refreshed")
