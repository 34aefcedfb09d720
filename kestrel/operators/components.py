"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` (its smallest vertex) for every vertex of the undirected edges ``a, b``.

    Each round points every vertex at the smallest one around it, first over
    larger neighbours and then over smaller ones, until only stars are left;
    that takes a logarithmic number of rounds also for long chains. Every
    round is a table in the run's shared folder. A vertex whose only edges are
    self-loops is its own component; edges with a null end are left out.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    links, before, step = edges.where("a != b"), None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(links.join(least, "a").select("a", F.col("m").alias("b"))).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a != b").distinct(), f"round-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
    alone = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    return alone.join(links.select(F.col("a").alias("vertex"), F.col("b").alias("component")), "vertex", "left") \
        .select("vertex", F.coalesce("component", "vertex").alias("component"))
