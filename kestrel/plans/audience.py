"""Audience jobs on the item-user feedback log.

Each feedback_log row is one undirected edge between item ``item_id`` and
user ``user_id`` (separate id spaces); repeated rows add weight. Seeds are
the fixed catalogue items 1 to 36. Every function takes the session and the
folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.expansion import ExpansionParams, expand, seed_credit, trace
from kestrel.operators.ranking import ranked_running_totals
from kestrel.operators.walks import iterate
from kestrel.session import state_folder
from kestrel.sources.tables import read_table, table_signature

# The seed catalogue: items 1 to 36.
SEED_ITEMS = tuple(range(1, 37))
# Expansion settings, for unit and click-weighted edges alike: at most 100
# steps with b = 1 and l = 1.
EXPANSION = ExpansionParams(seeds=SEED_ITEMS, k=500, epsilon=0.0001, c4=420000, steps=100)


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    log = read_table(spark, data_dir, "feedback_log")
    return log.select(*cols) if cols else log


def _unit_graph(spark, data_dir):
    log = _log(spark, data_dir, "item_id", "user_id")
    return log, G.compact_edges(G.unit_edges(log))


def _buckets(spark, data_dir):
    """Walk-graph buckets sized from the log's stored bytes."""
    return G.buckets_for(table_signature(spark, data_dir, "feedback_log")[1])


def feedback_audience_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 vertices closest to the seed items by a truncated lazy walk,
    from the first step whose sweep accepts; the audience is written to the
    job's state folder and read back."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "feedback_audience_expansion", table_signature(spark, data_dir, "feedback_log"), EXPANSION)
    return expand(spark, compact, EXPANSION, state, buckets=_buckets(spark, data_dir))


def audience_expansion_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the flagship walk evolved, step by step: nonzero entries and mass
    of q, what the truncation kept, and how many vertices (and users) score
    high enough to end an accepted prefix. Runs (or resumes) the expansion
    first, then reads its step folders; useful for choosing epsilon and c4."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "feedback_audience_expansion", table_signature(spark, data_dir, "feedback_log"), EXPANSION)
    expand(spark, compact, EXPANSION, state, buckets=_buckets(spark, data_dir))
    return trace(spark, state, EXPANSION).select(
        "step", "nonzero", "mass", "kept",
        "kept_mass", "above_threshold", "users_above_threshold")


def audience_users_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same expansion, returning the accepted prefix's first k users."""
    _, compact = _unit_graph(spark, data_dir)
    # Same walk as the unweighted expansion, so the same state folder.
    state = state_folder(spark, "feedback_audience_expansion", table_signature(spark, data_dir, "feedback_log"),
                         EXPANSION)
    return expand(spark, compact, EXPANSION, state, users_only=True, buckets=_buckets(spark, data_dir))


def audience_seed_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which seed items the users of the audience come from."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "feedback_audience_expansion", table_signature(spark, data_dir, "feedback_log"), EXPANSION)
    return seed_credit(spark, compact, EXPANSION, state, _buckets(spark, data_dir))


def click_weighted_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expansion with click weights on edges, degrees and volume."""
    log = _log(spark, data_dir, "item_id", "user_id", "clicks")
    compact = G.compact_edges(G.weighted_edges(log, "clicks"))
    state = state_folder(spark, "click_weighted_expansion", table_signature(spark, data_dir, "feedback_log"), EXPANSION)
    return expand(spark, compact, EXPANSION, state, buckets=_buckets(spark, data_dir))


#: Feedback from this instant on judges an audience that was found before it.
JUDGED_FROM = "2024-05-14T00:00:00+00:00"


def audience_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the users of the audience come back to the seed items more often
    than others? The audience is found on earlier feedback alone and judged
    on later feedback. Users who are seen only later belong to neither group."""
    log, start = _log(spark, data_dir, "item_id", "user_id", "logged_at"), F.to_timestamp(F.lit(JUDGED_FROM))
    early, late = log.where(F.col("logged_at") < start), log.where(F.col("logged_at") >= start)
    state = state_folder(spark, "audience_holdout_lift", table_signature(spark, data_dir, "feedback_log"), EXPANSION, JUDGED_FROM)
    audience = expand(spark, G.compact_edges(G.unit_edges(early)), EXPANSION, state, users_only=True,
                      buckets=_buckets(spark, data_dir)).select("user_id")
    back = late.where(F.col("item_id").isin(*SEED_ITEMS)).select("user_id").distinct()
    users = early.select("user_id").distinct().join(back.withColumn("back", F.lit(1)), "user_id", "left")

    def group(name, members):
        counts = members.agg(F.count("*").alias("users"), F.count("back").alias("returned"))
        return counts.select(F.lit(name).alias("grp"), "users", "returned", F.try_divide("returned", "users").alias("rate"))
    return group("audience", users.join(audience, "user_id", "left_semi")) \
        .unionByName(group("others", users.join(audience, "user_id", "left_anti")))


def _walk_output(df: DataFrame, value: str) -> DataFrame:
    return df.select("step", "kind", "vertex_id", F.col("mass").alias(value))


def lazy_walk_propagation(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Seed mass spread by ``M = (A D^-1 + I) / 2`` for three untruncated steps."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "lazy_walk_propagation", table_signature(spark, data_dir, "feedback_log"), steps)
    graph, deg = G.materialize(spark, compact, f"{state}/graph", _buckets(spark, data_dir))
    out = iterate(spark, f"{state}/steps", G.seed_vector(deg, list(SEED_ITEMS)), len(SEED_ITEMS),
                  lambda r, n: G.lazy_step(r, graph, n), steps)
    return _walk_output(out, "mass")


def truncated_walk_mass(spark: SparkSession, data_dir: str, steps: int = 3,
                        epsilon: float = 0.0001) -> DataFrame:
    """The lazy walk, keeping after each step only mass of at least
    ``degree * epsilon``; reports the kept mass."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "truncated_walk_mass", table_signature(spark, data_dir, "feedback_log"), steps, epsilon)
    graph, deg = G.materialize(spark, compact, f"{state}/graph", _buckets(spark, data_dir))
    out = iterate(spark, f"{state}/steps", G.seed_vector(deg, list(SEED_ITEMS)), len(SEED_ITEMS),
                  lambda r, n: G.truncate(G.lazy_step(r, graph, n), epsilon), steps)
    return _walk_output(out, "mass")


def walk_count_propagation(spark: SparkSession, data_dir: str, steps: int = 19) -> DataFrame:
    """Number of t-step walks from the seed set, ``A^t r`` for t = 1..19."""
    _, compact = _unit_graph(spark, data_dir)
    state = state_folder(spark, "walk_count_propagation", table_signature(spark, data_dir, "feedback_log"), steps)
    graph, deg = G.materialize(spark, compact, f"{state}/graph", _buckets(spark, data_dir))
    start = G.seed_vector(deg, list(SEED_ITEMS)).select("kind", "vertex_id", "mass")
    out = iterate(spark, f"{state}/steps", start, len(SEED_ITEMS),
                  lambda r, n: G.walk_count_step(r, graph, n), steps)
    return out.select("step", "kind", "vertex_id", F.col("mass").alias("walks"))


def _one_step(spark, data_dir):
    """Degrees, and the vertices that one step from the seeds reaches. Only the seeds' own edges carry mass in it, so
    the scan leaves the others out."""
    edges = G.unit_edges(_log(spark, data_dir, "item_id", "user_id"))
    deg = G.degrees(edges)
    near = G.compact_edges(edges.where(F.col("item_id").isin(*SEED_ITEMS)))
    q = G.lazy_step(G.seed_vector(deg, list(SEED_ITEMS)), G.in_memory(G.annotate(near, deg)), len(SEED_ITEMS))
    return deg, G.with_score(q)


def sweep_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefix of the one-step walk ranking with its running degree
    volume, running user count and lowest score."""
    _, q = _one_step(spark, data_dir)
    ranked = ranked_running_totals(
        q, G.score_order(),
        {"volume": F.col("degree"),
         "users": F.when(F.col("kind") == G.USER, 1).otherwise(0).cast("long")})
    return ranked.select(F.col("rank").cast("long").alias("rank"), "kind", "vertex_id",
                         "score",
                         F.col("volume").cast("double").alias("volume"),
                         F.col("users").cast("long").alias("users"))


TOP_VOLUME_SIZES = (10, 100, 1000)


def top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total degree of the j best vertices by one-step score, j = 10, 100, 1000."""
    _, q = _one_step(spark, data_dir)
    # A bounded top-k: each task keeps only its best rows, then one small merge.
    top = q.orderBy(*G.score_order()).limit(max(TOP_VOLUME_SIZES))
    ranked = top.select(F.row_number().over(Window.orderBy(*G.score_order())).alias("r"), "degree")
    aggs = []
    for j in TOP_VOLUME_SIZES:
        aggs += [F.lit(j), F.count(F.when(F.col("r") <= j, 1)),
                 F.coalesce(F.sum(F.when(F.col("r") <= j, F.col("degree"))), F.lit(0.0))]
    wide = ranked.agg(F.array(*[F.struct(aggs[i].cast("int").alias("j"),
                                         aggs[i + 1].cast("long").alias("vertices"),
                                         aggs[i + 2].cast("double").alias("volume"))
                                for i in range(0, len(aggs), 3)]).alias("rows"))
    return wide.select(F.inline("rows"))


def feedback_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric adjacency matrix, one row per ordered joined pair."""
    _, compact = _unit_graph(spark, data_dir)
    return G.adjacency(compact)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and click-weighted degree (null clicks count 0) of every vertex."""
    log = _log(spark, data_dir, "item_id", "user_id", "clicks")
    clicks = F.coalesce(F.col("clicks"), F.lit(0.0))

    def side(kind, col):
        return log.groupBy(col).agg(F.count(F.lit(1)).alias("degree"),
                                    F.sum(clicks).alias("wd")).select(
            F.lit(kind).alias("kind"), F.col(col).alias("vertex_id"), "degree",
            F.col("wd").alias("weighted_degree"))
    return side(G.ITEM, "item_id").unionByName(side(G.USER, "user_id"))


def graph_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts with the unweighted and click-weighted volume."""
    log = _log(spark, data_dir, "item_id", "user_id", "clicks")
    return log.agg(
        (F.count_distinct("item_id") + F.count_distinct("user_id")).alias("vertices"),
        F.count(F.lit(1)).alias("edges"),
        (2 * F.count(F.lit(1))).alias("volume"),
        (2 * F.coalesce(F.sum("clicks"), F.lit(0.0))).alias("weighted_volume"))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``M = (A D^-1 + I) / 2`` as coordinate rows."""
    _, compact = _unit_graph(spark, data_dir)
    deg = G.degrees(compact)
    m = G.transition_matrix(G.annotate(compact, deg), deg)
    return m


def walk_vertex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's one-step mass and mass over degree (0 when unreached)."""
    deg, q = _one_step(spark, data_dir)
    return (deg.join(q.select("kind", "vertex_id", "mass"), G.KEY, "left")
            .select("kind", "vertex_id", F.col("degree").cast("long").alias("degree"),
                    F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass"),
                    (F.coalesce(F.col("mass"), F.lit(0.0)) / F.col("degree")).alias("score")))


def seed_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass 1.0 on each seed item present in the log."""
    log = _log(spark, data_dir, "item_id")
    return (log.filter(F.col("item_id").isin(list(SEED_ITEMS))).select("item_id").distinct()
            .select("item_id", F.lit(1.0).alias("mass")))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and users with their kind and the time they were first seen."""
    log = _log(spark, data_dir, "item_id", "user_id", "logged_at")
    items = log.groupBy("item_id").agg(F.min("logged_at").alias("first_seen")).select(
        F.lit(G.ITEM).alias("kind"), F.col("item_id").alias("vertex_id"), "first_seen")
    users = log.groupBy("user_id").agg(F.min("logged_at").alias("first_seen")).select(
        F.lit(G.USER).alias("kind"), F.col("user_id").alias("vertex_id"), "first_seen")
    return items.unionByName(users)
