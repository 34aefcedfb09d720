"""Global ranking with running totals, spread over many tasks.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task. Here
the rows are range-partitioned on the full sort key (so ties on the leading
column are still split by the later ones), each range is ranked by its own
task, and each range's totals are shifted by the totals of the ranges
before it. Only one row per range ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


# Rows per range of the distributed ranking.
ROWS_PER_RANGE = 2_000_000


def ranked_running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                          rank_col: str = "rank", parts: int | None = None,
                          rows: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based, in ``order``) and one running total per entry of
    ``sums`` (name -> expression summed over ranks 1..rank).

    ``order`` must be a total order (end it with a unique key) for the
    ranks to repeat between runs. The number of ranges is ``parts``, or
    about one per ``ROWS_PER_RANGE`` of ``rows`` when the row count is
    known, never more than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if parts is None:
        parts = most if rows is None else max(1, min(most, -(-int(rows) // ROWS_PER_RANGE)))
    names = list(sums)
    base = df.select("*", *[e.alias(f"_x_{n}") for n, e in sums.items()])
    checkpoint_root(spark)
    # The range bounds come from a sample, and the rows reaching the sampler
    # may arrive in a different order if recomputed; so the range assignment
    # is materialized once (a reliable checkpoint, which also survives lost
    # executors) and both branches below read that same assignment.
    ranged = (base.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row per range: its size and totals, then exclusive offsets.
    per_part = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_x_{n}").alias(f"_t_{n}") for n in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names])
    # offsets holds one row per range (at most ``parts`` rows): safe to broadcast.
    within = Window.partitionBy("_part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(rank_col, F.row_number().over(within) + F.col("_off_n")))
    for n in names:
        out = out.withColumn(n, F.sum(f"_x_{n}").over(running) + F.col(f"_off_{n}"))
    drop = ["_part", "_off_n"] + [f"_x_{n}" for n in names] + [f"_off_{n}" for n in names]
    return out.drop(*drop)


def positions_in_groups(df: DataFrame, key: str, order: list[Column], name: str = "position") -> DataFrame:
    """Add each row's position (from 1) within its ``key``, in ``order``.

    Rows are dealt in ranges of the key and the order together, so a hot key is spread over many tasks. Only the first
    key of a range can have begun in an earlier one; its rows are shifted by those that stand there. ``order`` must be
    a total order within a key."""
    checkpoint_root(df.sparkSession)
    # Materialized for the same reason as above.
    ranged = df.repartitionByRange(F.col(key), *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_part", key).count().withColumn("_before", F.sum("count").over(before)) \
        .where("_before > 0").select("_part", F.col(key).alias("_key"), "_before")
    within = F.row_number().over(Window.partitionBy("_part", key).orderBy(*order))
    # At most one row per range, so small enough to broadcast.
    return ranged.withColumn("_within", within).alias("r") \
        .join(F.broadcast(shifts).alias("s"), F.expr(f"r._part = s._part AND r.{key} <=> s._key"), "left") \
        .select("r.*", (F.col("_within") + F.coalesce("_before", F.lit(0))).alias(name)).drop("_part", "_within")
