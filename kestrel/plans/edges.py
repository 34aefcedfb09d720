"""Jobs on a general graph given as edge-list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.operators.expansion import ExpansionParams, expand
from kestrel.session import scratch_folder, state_folder
from kestrel.sources.tables import read_table, table_signature

SEEDS = 36
EXPANSION = ExpansionParams(seeds=tuple(range(SEEDS)), k=500, epsilon=0.0001, c4=420000, steps=100)
#: The lines of each layout that hold an edge, and the number that its first vertex has.
LAYOUTS = {"pair": (r"^([0-9]+) ([0-9]+)$", 0), "weighted": (r"^([0-9]+) ([0-9]+) ((?=.*[1-9])[0-9]+(?:\.[0-9]+)?)$", 0),
           "log": (r"^([0-9]+),([0-9]+),(?s:.*)$", 1)}


def parse_edges(lines: DataFrame) -> DataFrame:
    """The edges ``a, b, w`` of lines ``layout, value``; other lines are left out. Without a weight, ``w`` is 1."""
    parts = []
    for layout, (pattern, first) in LAYOUTS.items():
        vertex = lambda i: F.regexp_extract("value", pattern, i).try_cast("long") - first
        weight = F.regexp_extract("value", pattern, 3).cast("double") if layout == "weighted" else F.lit(1.0)
        parts.append(lines.where((F.col("layout") == layout) & F.col("value").rlike(pattern))
                     .select(vertex(1).alias("a"), vertex(2).alias("b"), weight.alias("w")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where("a >= 0 AND b >= 0")


def edge_list_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the edge-list graph, with their size and the seeds that they hold: what a walk from
    the seeds can ever reach."""
    edges = parse_edges(read_table(spark, data_dir, "edge_lines"))
    part = connected_components(edges)
    lines = edges.groupBy("a").agg(F.count("*").alias("edges"))
    return part.join(lines, part["vertex"] == lines["a"], "left").groupBy("component").agg(
        F.count("*").alias("vertices"), F.coalesce(F.sum("edges"), F.lit(0)).alias("edges"),
        F.count_if(F.col("vertex") < SEEDS).alias("seeds"))


def edge_list_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 vertices closest to the seeds, by the truncated lazy walk over a graph that comes as text files, a
    folder for each layout of their lines."""
    files = f"{scratch_folder(spark, 'edge_files')}/lines"
    read_table(spark, data_dir, "edge_lines").select("layout", "value").write.partitionBy("layout").text(files, lineSep="\n")
    lines = spark.read.text(files, lineSep="\n")
    if "layout" not in lines.columns:  # no lines, so no folders
        lines = lines.withColumn("layout", F.lit(None).cast("string"))
    edges = parse_edges(lines)
    state = state_folder(spark, "edge_list_expansion", table_signature(spark, data_dir, "edge_lines"), EXPANSION)
    return expand(spark, edges, EXPANSION, state, first_user=SEEDS + 1).drop("kind")
