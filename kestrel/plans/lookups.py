"""Lookup-style jobs: id lists per type, a device's top work-hour place,
staff names per age written as text, and SQL-registered user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import udfs
from kestrel.operators import relational as R
from kestrel.session import scratch_folder
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_lines, write_lines

WORK_HOURS = (9, 17)


def merge_ids_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's meta ids joined by commas in input (link id) order."""
    links = read_table(spark, data_dir, "type_links").filter(F.col("metaid").isNotNull())
    return R.merge_in_order(links, "typeid", "metaid", "link_id", ",").withColumnRenamed("merged", "metaids")


def top_location(df: DataFrame, entity: str, hour: str, records: str,
                 hours: tuple[int, int] = WORK_HOURS) -> DataFrame:
    """Per entity, the place (``lat_lng``) of the single largest count among
    ``lat_lng_count`` records in the inclusive hour range; ties go to the
    greatest place, and ``''`` when there is none. Counts are not summed."""
    rec = F.explode_outer(records).alias("rec")
    rows = df.select(entity, hour, rec)
    parts = F.split(F.col("rec"), "_")
    count_text = F.try_element_at(parts, F.lit(3))
    valid = (F.col(hour).between(*hours) & (F.size(parts) == 3)
             & count_text.rlike(r"^[0-9]+$"))
    count = count_text.try_cast("decimal(38,0)")
    place = F.concat_ws("_", F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2)))
    best = F.max(F.when(valid & (count > 0), F.struct(count.alias("c"), place.alias("p"))))
    return rows.groupBy(entity).agg(F.coalesce(best["p"], F.lit("")).alias("place"))


def work_hours_top_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's place of largest single count between 9:00 and 17:59."""
    dh = read_table(spark, data_dir, "device_hours")
    return top_location(dh, "device_id", "hour", "records")


def staff_names_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staff as Parquet, join each trimmed age's names with '|' (sorted
    by code point), write ``age<TAB>names`` text lines and read them back."""
    root = scratch_folder(spark, "staff_names_by_age")
    read_table(spark, data_dir, "staff").write.parquet(f"{root}/staff")
    staff = spark.read.parquet(f"{root}/staff")
    age = F.trim(F.col("age"))
    keyed = staff.filter(age.isNotNull() & (age != ""))
    joined = R.concat_by_key(keyed, age, "name", "|")
    write_lines(joined.select(F.concat_ws("\t", "key", "joined").alias("value")), f"{root}/names")
    lines = read_lines(spark, f"{root}/names")
    return lines.select(F.substring_index("value", "\t", 1).alias("age"),
                        F.expr("substr(value, instr(value, '\t') + 1)").alias("names"))


def upper_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names upper-cased by a user function registered for SQL."""
    udfs.register_scalar(spark, "upper_text", udfs.upper_text, "string")
    read_table(spark, data_dir, "staff").select("staff_id", "name").createOrReplaceTempView("staff_names")
    return spark.sql("SELECT staff_id, upper_text(name) AS name_upper FROM staff_names")


def average_salary_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary through the SQL-registered (sum, count) user aggregate."""
    udfs.register_average(spark, "merge_average")
    read_table(spark, data_dir, "staff").select("staff_id", "salary").createOrReplaceTempView("staff_salaries")
    sql = udfs.average_sql("staff_salaries", "salary", "merge_average", bucket_key="staff_id")
    return spark.sql(sql)
