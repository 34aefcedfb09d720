"""Partitioned Parquet exports: search-index bulk files per ``key=value``
folder, and an audit of a partitioned folder tree.

Bulk files hold, for every row, an action line naming the index (and the
routing value, and a document id when given) followed by the row as a JSON
document, ready for a bulk loader. One scan writes every index: the rows
are written partitioned by their index name, never one job per folder.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root, many_folders, small_files
from kestrel.sources import fs


#: The folder of rows whose key is null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Bulk files that a task writes at the same time: one for each of the small files that a task reads with Spark's usual settings.
OPEN_FILES = 32


def bulk_lines(df: DataFrame, index: F.Column, columns: list[str], routing: str | None = None,
               doc_id: str | None = None) -> DataFrame:
    """``(index, value)`` where value is ``action + '\\n' + document``."""
    action_fields = [index.alias("_index")]
    if routing:
        action_fields.append(F.col(routing).cast("string").alias("routing"))
    if doc_id:
        action_fields.append(F.col(doc_id).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*action_fields).alias("index")))
    doc = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(index.alias("index"), F.concat_ws("\n", action, doc).alias("value"))


def export_search_index(spark: SparkSession, root: str, key: str, prefix: str, columns: list[str],
                        out: str, routing: str | None = None, schema=None) -> None:
    """Write bulk files for every ``key=value`` folder under ``root`` (folders
    starting with ``_`` or ``.`` are skipped by the scan) into
    ``out/index=<prefix>_<value>/``. ``schema`` (data and key columns)
    lets an empty tree be read.

    Each file holds rows of one key, so a task writes few indexes and needs
    no sort, which would hold its lines, many times the size of its input."""
    with many_folders(spark, OPEN_FILES):
        src = (spark.read.schema(schema) if schema is not None else spark.read).parquet(root)
        write_bulk_files(src, key, prefix, columns, out, routing)


def write_bulk_files(rows: DataFrame, key: str, prefix: str, columns: list[str], out: str, routing: str | None = None) -> None:
    """Write the rows of each ``key`` as bulk files of index ``<prefix>_<key>``, straight from the tasks that have
    them: rows read from folders of one key each already lie together."""
    index = F.concat(F.lit(f"{prefix}_"), F.col(key).cast("string"))
    with many_folders(rows.sparkSession):
        bulk_lines(rows, index, columns, routing).write.partitionBy("index").text(out)


def read_bulk_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per index: documents, distinct routing values and the sum of the
    documents' ``std_cnt``, read back from written bulk files."""
    with many_folders(spark):
        lines = spark.read.text(out)
    if "index" not in lines.columns:
        # An empty export has no index folders to discover.
        lines = lines.withColumn("index", F.lit(None).cast("string"))
    is_action = F.col("value").startswith('{"index":')
    routing = F.get_json_object("value", "$.index.routing")
    cnt = F.get_json_object("value", "$.std_cnt").cast("long")
    return lines.groupBy("index").agg(
        F.count(F.when(~is_action, 1)).alias("documents"),
        F.count_distinct(F.when(is_action, routing)).alias("routings"),
        F.sum(F.when(~is_action, cnt)).alias("cnt_sum"))


def write_partitioned(df: DataFrame, root: str, key: str):
    """Parquet in ``key=value`` folders. Rows are rebalanced by key first:
    few files per folder, and a hot key is split over several tasks.
    Returns the schema to read the tree back with (key last)."""
    with many_folders(df.sparkSession):
        df.hint("rebalance", key).write.partitionBy(key).parquet(root)
    from pyspark.sql import types as T
    return T.StructType([f for f in df.schema.fields if f.name != key] + [df.schema[key]])


def audit_partitions(spark: SparkSession, root: str, key: str, schema=None) -> DataFrame:
    """Rows, data files and bytes per ``key=value`` folder, and whether the
    folder still holds a ``_temporary`` folder (an unfinished write).

    Every folder has a row, with zeros where it holds no data file. Rows,
    files and sizes come from one scan of the file metadata columns; the
    folders and unfinished writes are found by one glob each. The scan runs
    at once, and its result is kept as a checkpoint.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    with many_folders(spark):
        tree = reader.parquet(root)
    scan = tree.select(key, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    per_file = scan.groupBy(key, "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    per_part = per_file.groupBy(key).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                         F.sum("size").alias("bytes"))
    checkpoint_root(spark)  # names the folder for checkpoints if nothing has yet
    with small_files(spark):
        per_part = per_part.checkpoint()
    jvm = spark.sparkContext._jvm
    fsys, path = fs._fs_and_path(spark, root)
    start = f"{fsys.makeQualified(path).toString()}/{key}="

    def folders(inside: str = "") -> set[str]:
        found = fsys.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{key}=*{inside}"))
        # All paths come in one string, "{a,b}": a call for each would take longer than the listing.
        paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))
        return {unquote(p[:-1].removesuffix(inside)) for p in paths[1:].split(start)[1:]}

    unfinished = folders("/_temporary")
    known = spark.createDataFrame([(v, v in unfinished) for v in sorted(folders())], "value string, unfinished boolean")
    per_part = per_part.withColumn("value", F.coalesce(F.col(key).cast("string"), F.lit(NULL_FOLDER))).drop(key)
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return known.join(per_part, "value", "left").select(
        F.when(F.col("value") != NULL_FOLDER, F.col("value")).cast(scan.schema[key].dataType).alias(key),
        count("rows"), count("files"), count("bytes"), "unfinished")
