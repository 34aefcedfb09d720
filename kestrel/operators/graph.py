"""Item-user interaction graphs and random walks on them.

The graph is bipartite: every edge joins an item and a user, and the two
id spaces are separate, so a vertex is the pair ``(kind, vertex_id)`` with
kind ``'item'`` or ``'user'``. Edges are kept once per item-user pair in
compact form ``(item_id, user_id, w)``; repeated rows add to ``w``. The
symmetric adjacency matrix A, degrees, the lazy transition matrix
``M = (A D^-1 + I) / 2`` and walk vectors ``(kind, vertex_id, mass)`` are all
DataFrames. Zeros are never stored.

A walk step is two joins of the mass vector with the edges (items spread
to users, users to items) and one keyed sum. The edges carry both endpoint
degrees (``annotate``), so a step never joins the degree table. When the
vector's counted size is under a fixed bound it is broadcast and the edge
table is streamed without any shuffle; beyond that it is a shuffle join,
where adaptive execution splits hot items (one item may own a large share
of all edges) across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources import fs

ITEM = "item"
USER = "user"
KEY = ["kind", "vertex_id"]

# Largest mass vector (rows) that a walk step broadcasts to every task.
BROADCAST_ROWS = 2_000_000


def unit_edges(log: DataFrame, item: str = "item_id", user: str = "user_id") -> DataFrame:
    """One unit-weight edge per log row; any other field is ignored."""
    return log.select(F.col(item).alias("item_id"), F.col(user).alias("user_id"),
                      F.lit(1.0).alias("w"))


def weighted_edges(log: DataFrame, weight: str = "clicks", item: str = "item_id",
                   user: str = "user_id") -> DataFrame:
    """One edge per log row weighing ``weight``; rows without a positive weight are dropped."""
    w = F.col(weight).cast("double")
    return (log.filter(w > 0)
            .select(F.col(item).alias("item_id"), F.col(user).alias("user_id"), w.alias("w")))


def compact_edges(edges: DataFrame) -> DataFrame:
    """Sum repeated item-user pairs into one row each: ``(item_id, user_id, w)``.

    Partial aggregation runs before the shuffle, and the key is the pair, so
    an item with a huge share of rows is still spread over many tasks.
    """
    return edges.groupBy("item_id", "user_id").agg(F.sum("w").alias("w"))


def adjacency(compact: DataFrame) -> DataFrame:
    """Symmetric adjacency: every pair in both directions,
    ``(a_kind, a_id, b_kind, b_id, weight)``."""
    fwd = compact.select(F.lit(ITEM).alias("a_kind"), F.col("item_id").alias("a_id"),
                         F.lit(USER).alias("b_kind"), F.col("user_id").alias("b_id"),
                         F.col("w").alias("weight"))
    back = compact.select(F.lit(USER).alias("a_kind"), F.col("user_id").alias("a_id"),
                          F.lit(ITEM).alias("b_kind"), F.col("item_id").alias("b_id"),
                          F.col("w").alias("weight"))
    return fwd.unionByName(back)


def degrees(edges: DataFrame) -> DataFrame:
    """``(kind, vertex_id, degree)``: the weight sum of each vertex's edges.

    Works on raw or compact edges; both give the same sums.
    """
    items = edges.groupBy("item_id").agg(F.sum("w").alias("degree")).select(
        F.lit(ITEM).alias("kind"), F.col("item_id").alias("vertex_id"), "degree")
    users = edges.groupBy("user_id").agg(F.sum("w").alias("degree")).select(
        F.lit(USER).alias("kind"), F.col("user_id").alias("vertex_id"), "degree")
    return items.unionByName(users)


def volume(deg: DataFrame) -> Column:
    """Aggregate expression for the graph volume (sum of all degrees)."""
    return F.sum(deg["degree"])


def annotate(compact: DataFrame, deg: DataFrame) -> DataFrame:
    """Compact edges with both endpoint degrees:
    ``(item_id, user_id, w, d_item, d_user)``. Built once per graph, so that
    walk steps carry target degrees along and never re-join the degree
    table. The degree side has one row per vertex; a hot item's many edge
    rows are split across tasks by adaptive skew-join handling."""
    item_deg = deg.filter(F.col("kind") == ITEM).select(
        F.col("vertex_id").alias("item_id"), F.col("degree").alias("d_item"))
    user_deg = deg.filter(F.col("kind") == USER).select(
        F.col("vertex_id").alias("user_id"), F.col("degree").alias("d_user"))
    return compact.join(item_deg, "item_id").join(user_deg, "user_id")


def transition_matrix(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Lazy walk matrix ``M = (A D^-1 + I) / 2`` as
    ``(row_kind, row_id, col_kind, col_id, value)`` from annotated edges;
    every column sums to 1."""
    to_item_row = edges.select(F.lit(ITEM).alias("row_kind"), F.col("item_id").alias("row_id"),
                               F.lit(USER).alias("col_kind"), F.col("user_id").alias("col_id"),
                               (F.col("w") / (2 * F.col("d_user"))).alias("value"))
    to_user_row = edges.select(F.lit(USER).alias("row_kind"), F.col("user_id").alias("row_id"),
                               F.lit(ITEM).alias("col_kind"), F.col("item_id").alias("col_id"),
                               (F.col("w") / (2 * F.col("d_item"))).alias("value"))
    diag = deg.select(F.col("kind").alias("row_kind"), F.col("vertex_id").alias("row_id"),
                      F.col("kind").alias("col_kind"), F.col("vertex_id").alias("col_id"),
                      F.lit(0.5).alias("value"))
    return to_item_row.unionByName(to_user_row).unionByName(diag)


def seed_vector(deg: DataFrame, seeds: list[int], kind: str = ITEM) -> DataFrame:
    """Mass 1.0 on each seed vertex present in the graph (not normalized):
    ``(kind, vertex_id, mass, degree)``."""
    return (deg.filter((F.col("kind") == kind) & F.col("vertex_id").isin(list(seeds)))
            .select("kind", "vertex_id", F.lit(1.0).alias("mass"), "degree"))


@dataclass
class WalkGraph:
    """Annotated edges ready for walk steps.

    ``by_item`` and ``by_user`` hold the same edges; when ``buckets`` is set
    they are stored in ``ib=`` / ``ub=`` folders by a hash of the item or
    user id, and a step joins on (bucket, id) as well, so Spark's dynamic
    partition pruning reads only the buckets holding the vector's vertices
    instead of the whole edge table.
    """
    by_item: DataFrame
    by_user: DataFrame
    buckets: int = 0


@dataclass
class OneSpaceGraph:
    """A graph whose vertices share one id space: every edge in both
    directions as ``(from_id, kind, vertex_id, w, degree)``, with the kind
    and degree of the vertex that it leads to."""
    edges: DataFrame


def in_memory(edges: DataFrame) -> WalkGraph:
    """A walk graph over annotated edges as they are (no bucket folders)."""
    return WalkGraph(edges, edges, 0)


def bucket_of(col: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _once(spark, path: str, rows: DataFrame) -> DataFrame:
    """``rows`` as written under ``path``, by this run or an earlier one."""
    done = fs.committed_attempt(spark, path)
    if done is None:
        done = fs.new_attempt(path)
        rows.write.parquet(done)
    return spark.read.parquet(done)


def materialize_one_space(spark, edges: DataFrame, folder: str, first_user: int) -> tuple[OneSpaceGraph, DataFrame]:
    """Write the graph of undirected edges ``a, b, w`` under ``folder`` and
    return ``(graph, degrees)``. Repeated edges add weight, an edge from a
    vertex to itself counts twice, and ids from ``first_user`` on are users."""
    kind = F.when(F.col("vertex_id") >= first_user, USER).otherwise(ITEM).alias("kind")
    ends = lambda a, b: edges.select(F.col(a).alias("from_id"), F.col(b).alias("vertex_id"), "w")
    both = ends("a", "b").unionByName(ends("b", "a")).groupBy("from_id", "vertex_id").agg(F.sum("w").alias("w"))
    deg = _once(spark, f"{folder}/degrees",
                both.groupBy("vertex_id").agg(F.sum("w").alias("degree")).select(kind, "vertex_id", "degree"))
    return OneSpaceGraph(_once(spark, f"{folder}/edges", both.join(deg, "vertex_id"))), deg


def materialize(spark, compact: DataFrame, folder: str, buckets: int) -> tuple[WalkGraph, DataFrame]:
    """Write the degrees and the bucketed annotated edges under ``folder``
    once (each write in its own attempt folder; a committed one is reused by
    a restarted run) and return ``(graph, degrees)`` read back from there.

    Writes are rebalanced on the bucket, so a hot item's bucket is split
    over several tasks and files rather than sent to one."""
    def once(name, build):
        path = fs.committed_attempt(spark, f"{folder}/{name}")
        if path is None:
            path = fs.new_attempt(f"{folder}/{name}")
            build(path)
        return spark.read.parquet(path)

    deg = once("degrees", lambda path: degrees(compact).write.parquet(path))
    edges = annotate(compact, deg)
    buckets = max(1, int(buckets))
    if buckets == 1:
        # Small graphs: one copy, no bucket folders.
        stored = once("edges", lambda path: edges.write.parquet(path))
        return in_memory(stored), deg
    by_item = once("by_item", lambda path: edges.withColumn("ib", bucket_of(F.col("item_id"), buckets))
                   .hint("rebalance", "ib").write.partitionBy("ib").parquet(path))
    by_user = once("by_user", lambda path: edges.withColumn("ub", bucket_of(F.col("user_id"), buckets))
                   .hint("rebalance", "ub").write.partitionBy("ub").parquet(path))
    return WalkGraph(by_item.withColumn("ib", F.col("ib").cast("int")),
                     by_user.withColumn("ub", F.col("ub").cast("int")), buckets), deg


def buckets_for(input_bytes: int, bytes_per_bucket: int = 512 << 20, most: int = 4096) -> int:
    """Bucket count for a walk graph built from ``input_bytes`` of log."""
    return max(1, min(most, -(-int(input_bytes) // bytes_per_bucket)))


def _maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(df) if rows is not None and rows <= BROADCAST_ROWS else df


def spread(mass: DataFrame, graph: WalkGraph | OneSpaceGraph, rows: int | None = None,
           value: Column | None = None, with_degree: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Push ``value`` (default ``mass``) of each vertex along its edges,
    scaled by edge weight: ``(kind, vertex_id, c)`` contributions, unsummed;
    with ``with_degree`` also the target's ``degree``, and the columns ``also``
    of ``mass`` go along.

    ``rows`` is the known row count of ``mass``; it decides the broadcast.
    """
    value = F.col("mass") if value is None else value
    src = mass.select("kind", "vertex_id", *also, value.alias("p")).filter(F.col("p") != 0)
    if isinstance(graph, OneSpaceGraph):
        moved = graph.edges.join(src.select(F.col("vertex_id").alias("from_id"), *also, "p"), "from_id")
        return moved.select("kind", "vertex_id", *also, (F.col("w") * F.col("p")).alias("c"), *["degree"] * with_degree)
    items = src.filter(F.col("kind") == ITEM).select(F.col("vertex_id").alias("item_id"), *also, "p")
    users = src.filter(F.col("kind") == USER).select(F.col("vertex_id").alias("user_id"), *also, "p")
    item_keys, user_keys = ["item_id"], ["user_id"]
    if graph.buckets:
        items = items.withColumn("ib", bucket_of(F.col("item_id"), graph.buckets))
        users = users.withColumn("ub", bucket_of(F.col("user_id"), graph.buckets))
        item_keys, user_keys = ["ib", "item_id"], ["ub", "user_id"]
    to_user = [F.col("d_user").alias("degree")] if with_degree else []
    to_item = [F.col("d_item").alias("degree")] if with_degree else []
    from_items = (graph.by_item.join(_maybe_broadcast(items, rows), item_keys)
                  .select(F.lit(USER).alias("kind"), F.col("user_id").alias("vertex_id"), *also,
                          (F.col("w") * F.col("p")).alias("c"), *to_user))
    from_users = (graph.by_user.join(_maybe_broadcast(users, rows), user_keys)
                  .select(F.lit(ITEM).alias("kind"), F.col("item_id").alias("vertex_id"), *also,
                          (F.col("w") * F.col("p")).alias("c"), *to_item))
    return from_items.unionByName(from_users)


def lazy_step(mass: DataFrame, graph: WalkGraph | OneSpaceGraph, rows: int | None = None,
              also: tuple[str, ...] = ()) -> DataFrame:
    """One lazy walk step ``q = M r``:
    ``q(v) = r(v)/2 + sum_x A(v, x) r(x) / (2 d(x))``.

    ``mass`` is ``(kind, vertex_id, mass, degree)``; the result has the same
    columns and holds the vertices with nonzero ``q``. One shuffle: the
    keyed sum (partially combined before it). Mass that differs in the columns
    ``also`` is walked apart."""
    moved = spread(mass, graph, rows, F.col("mass") / (2 * F.col("degree")), True, also)
    stay = mass.select("kind", "vertex_id", *also, (F.col("mass") / 2).alias("c"), "degree")
    q = moved.unionByName(stay).groupBy(*KEY, *also).agg(F.sum("c").alias("mass"), F.max("degree").alias("degree"))
    return q.filter(F.col("mass") != 0)


def walk_count_step(walks: DataFrame, graph: WalkGraph, rows: int | None = None) -> DataFrame:
    """One step of ``A r``: ``(kind, vertex_id, mass)`` where mass counts walks."""
    moved = spread(walks, graph, rows)
    return moved.groupBy(*KEY).agg(F.sum("c").alias("mass")).filter(F.col("mass") != 0)


def truncate(q: DataFrame, epsilon: float) -> DataFrame:
    """Keep ``q(v)`` only where ``q(v) >= d(v) * epsilon``; lost mass is not returned."""
    return q.filter(F.col("mass") >= F.col("degree") * F.lit(epsilon))


def score_order(score: str = "score_r") -> list[Column]:
    """Walk ranking: rounded score descending, then kind, then id ascending."""
    return [F.col(score).desc(), F.col("kind").asc(), F.col("vertex_id").asc()]


def with_score(q: DataFrame, places: int = 12) -> DataFrame:
    """Add ``score = mass / degree`` and its rounded ranking value ``score_r``."""
    score = F.col("mass") / F.col("degree")
    return q.withColumn("score", score).withColumn("score_r", F.round(score, places))
