"""Seed-based audience expansion: a truncated lazy random walk from seed
vertices, checked after every step by a sweep over the walk's ranking.

Step t maps the kept mass r to ``q = M r``. The next r keeps ``q(v)`` only
where ``q(v) >= d(v) * epsilon``. When q has ``s >= k`` nonzero entries its
vertices are ranked by ``q / d`` (descending, rounded to 12 places; ties by
kind then id) and prefix sizes ``min(j + 1, s)`` for ``j = k .. n - 1`` are
tried in order; the first prefix with at least k users, total degree in
``[2^(b+1), 5/6 vol)`` and lowest score at least ``(l + 2) 2^(b+1) / c4``
is accepted and its first k vertices are the audience.

Every step writes, under a state folder in the shared checkpoint root, the
rows of q that later work needs: those the truncation keeps and those
scoring at least the sweep's threshold (both bounded by the walk's mass
over epsilon or over the threshold, however many vertices a hot seed
touches). The step's totals (nonzero entries, mass, kept entries) are
measured from the cached step and stored beside it. Reading the rows back cuts
the lineage, each attempt has its own folder so nothing is overwritten,
and a restarted run resumes after the last committed step. Only scalars
(totals, the accepted prefix size) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.ranking import ranked_running_totals
from kestrel.sources import fs

RESULT_SCHEMA = ("rank int, kind string, vertex_id bigint, score double, "
                 "degree double, step int")
USERS_RESULT_SCHEMA = "rank int, user_id bigint, score double, degree double, step int"


@dataclass(frozen=True)
class ExpansionParams:
    seeds: tuple[int, ...]
    k: int
    epsilon: float
    c4: float
    steps: int = 100
    b: int = 1
    l: int = 1

    @property
    def min_volume(self) -> float:
        return float(2 ** (self.b + 1))

    @property
    def min_score(self) -> float:
        return (self.l + 2) * 2 ** (self.b + 1) / self.c4


def accepted_prefix(q: DataFrame, s: int, n: int, vol: float,
                    p: ExpansionParams) -> tuple[int | None, DataFrame]:
    """Run the sweep on one step's untruncated ``q`` (with degrees).

    Returns the accepted prefix size and the ranked candidates (cached;
    the caller releases them), or ``(None, None)``.
    Only vertices whose rounded score reaches the mass threshold can end an
    accepted prefix, and every vertex ranked before them scores higher, so
    the ranking is computed over those vertices alone; their number is at
    most ``total mass / (threshold * smallest degree)``.
    """
    if s < p.k or p.k >= n:
        return None, None
    lo, hi = (p.k + 1, s) if s > p.k else (p.k, p.k)
    cand = G.with_score(q).filter(F.col("score_r") >= F.lit(p.min_score))
    running = {"volume": F.col("degree"),
               "users": F.when(F.col("kind") == G.USER, 1).otherwise(0).cast("long")}
    ranked = ranked_running_totals(cand, G.score_order(), running, rows=s).persist()
    ok = ranked.filter(
        F.col("rank").between(lo, hi)
        & (F.col("users") >= p.k)
        & (F.col("volume") >= p.min_volume)
        & (F.col("volume") < F.lit(vol * 5.0 / 6.0)))
    size = ok.agg(F.min("rank")).first()[0]
    if size is None:
        ranked.unpersist()
        return None, None
    return int(size), ranked


def expand(spark: SparkSession, compact: DataFrame, p: ExpansionParams, state_dir: str,
           users_only: bool = False, buckets: int = 1, first_user: int | None = None) -> DataFrame:
    """Run the expansion on compact edges ``(item_id, user_id, w)`` and
    return the audience, read back from ``state_dir/result`` (or
    ``state_dir/users_result``). The graph is written once under
    ``state_dir/graph`` in ``buckets`` hash buckets per side (see
    :func:`graph.materialize`).

    With ``first_user`` the edges are ``(a, b, w)`` between vertices of one id
    space, in which that id and all above it are users.

    Columns: ``rank, kind, vertex_id, score, degree, step``; with
    ``users_only`` the prefix's first k users, ranked among users:
    ``rank, user_id, score, degree, step``.
    """
    # The walk (graph and steps) is shared by both outputs; each output has
    # its own result folder.
    result_path = f"{state_dir}/{'users_result' if users_only else 'result'}"
    done = fs.committed_attempt(spark, result_path)
    if done:
        return spark.read.parquet(done)

    if first_user is None:
        graph, deg = G.materialize(spark, compact, f"{state_dir}/graph", buckets)
    else:
        graph, deg = G.materialize_one_space(spark, compact, f"{state_dir}/graph", first_user)
    stats = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("vol"),
                    F.count(F.when(F.col("kind") == G.USER, 1)).alias("users")).first()
    n, vol = int(stats["n"]), float(stats["vol"] or 0.0)
    if int(stats["users"]) < p.k or p.k >= n:
        # No prefix can ever hold k users: no step can accept.
        return _write_empty(spark, result_path, users_only)

    # Resume after the last written step, if any.
    step, r, r_rows = 0, None, None
    for t in range(p.steps, 0, -1):
        last = _committed_step(spark, state_dir, t)
        if last:
            step = t
            break
    if step == 0:
        r = G.seed_vector(deg, list(p.seeds))
        r_rows = len(p.seeds)
    else:
        q, stats = last
        r = G.truncate(q, p.epsilon)
        r_rows = int(stats["kept"])
        # The sweep of the last written step may not have run yet.
        found = _sweep_and_write(spark, q, int(stats["nonzero"]), n, vol, p, step, users_only, result_path)
        if found is not None:
            return found

    result = None
    while step < p.steps:
        step += 1
        q, stats = _write_step(spark, state_dir, step, G.lazy_step(r, graph, r_rows), p)
        result = _sweep_and_write(spark, q, int(stats["nonzero"]), n, vol, p, step, users_only, result_path)
        if result is not None:
            break
        r = G.truncate(q, p.epsilon)
        r_rows = int(stats["kept"])
        if r_rows == 0:
            break
    if result is None:
        return _write_empty(spark, result_path, users_only)
    return result


def seed_credit(spark: SparkSession, compact: DataFrame, p: ExpansionParams, state_dir: str, buckets: int = 1) -> DataFrame:
    """Which seeds the users of an audience come from: ``item_id, degree, mass, share, users_reached, users_led`` for
    every seed in the graph, or no rows if there is no audience.

    The walk is taken again up to the accepted step with each seed's mass apart. What the truncation of a step keeps was
    decided on the sum over seeds, so it is read from the expansion's own steps."""
    users = expand(spark, compact, p, state_dir, users_only=True, buckets=buckets)
    accepted = users.agg(F.max("step")).first()[0]
    graph, deg = G.materialize(spark, compact, f"{state_dir}/graph", buckets)
    seeds = G.seed_vector(deg, list(p.seeds))
    mass = seeds.withColumn("seed", F.col("vertex_id"))
    for step in range(1, (accepted or 0) + 1):
        mass = G.lazy_step(mass, graph, also=("seed",))
        if step < accepted:
            kept = G.truncate(_committed_step(spark, state_dir, step)[0], p.epsilon)
            path = fs.new_attempt(f"{state_dir}/credit/step={step}")
            mass.join(kept.select(*G.KEY), G.KEY, "left_semi").write.parquet(path)
            mass = spark.read.parquet(path)
    credit = mass.where(F.col("kind") == G.USER).join(users.select(F.col("user_id").alias("vertex_id")), "vertex_id", "left_semi")
    lead = credit.groupBy("vertex_id").agg(F.max_by("seed", F.struct(F.round("mass", 12), -F.col("seed"))).alias("seed")) \
        .groupBy("seed").agg(F.count("*").alias("users_led"))
    sums = credit.groupBy("seed").agg(F.sum("mass").alias("mass"), F.count("*").alias("users_reached"))
    known = seeds.where(F.lit(accepted is not None)).select(F.col("vertex_id").alias("seed"), "degree")
    # One row per seed, so the total over all of them needs no more than one task.
    return known.join(sums, "seed", "left").join(lead, "seed", "left").fillna(0, ["mass", "users_reached", "users_led"]) \
        .select(F.col("seed").alias("item_id"), F.col("degree").cast("long").alias("degree"), "mass",
                (F.col("mass") / F.sum("mass").over(Window.partitionBy())).alias("share"), "users_reached", "users_led")


def _write_empty(spark, result_path, users_only):
    schema = USERS_RESULT_SCHEMA if users_only else RESULT_SCHEMA
    path = fs.new_attempt(result_path)
    spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.parquet(path)


def _sweep_and_write(spark, q, s, n, vol, p, step, users_only, result_path):
    size, ranked = accepted_prefix(q, s, n, vol, p)
    if size is None:
        return None
    if users_only:
        out = (ranked.filter((F.col("rank") <= size) & (F.col("kind") == G.USER)
                             & (F.col("users") <= p.k))
               .select(F.col("users").cast("int").alias("rank"),
                       F.col("vertex_id").alias("user_id"),
                       "score",
                       F.col("degree").cast("double").alias("degree"),
                       F.lit(step).cast("int").alias("step")))
    else:
        out = (ranked.filter(F.col("rank") <= p.k)
               .select(F.col("rank").cast("int").alias("rank"), "kind", "vertex_id",
                       "score",
                       F.col("degree").cast("double").alias("degree"),
                       F.lit(step).cast("int").alias("step")))
    path = fs.new_attempt(result_path)
    out.write.parquet(path)
    ranked.unpersist()
    return spark.read.parquet(path)


STEP_STATS = ("step int, nonzero bigint, mass double, kept bigint, kept_mass double, "
              "above_threshold bigint, users_above_threshold bigint")


def _write_step(spark, state_dir, step, q, p):
    """Write the rows of one step's q that later work needs and the step's
    totals; return the rows read back and the totals. q is cached for the
    two passes (totals, then the filtered write); its lineage is one step
    long, so a lost block is cheap to recompute."""
    scored = G.with_score(q).persist(StorageLevel.MEMORY_AND_DISK)
    kept = F.col("mass") >= F.col("degree") * F.lit(p.epsilon)
    above = F.col("score_r") >= F.lit(p.min_score)
    totals = scored.agg(
        F.count(F.lit(1)).alias("nonzero"), F.coalesce(F.sum("mass"), F.lit(0.0)).alias("mass"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.col("mass"))), F.lit(0.0)).alias("kept_mass"),
        F.count(F.when(above, 1)).alias("above_threshold"),
        F.count(F.when(above & (F.col("kind") == G.USER), 1)).alias("users_above_threshold")).first()
    path = fs.new_attempt(f"{state_dir}/q/step={step}")
    scored.filter(kept | above).select("kind", "vertex_id", "mass", "degree").write.parquet(path)
    scored.unpersist()
    stats = {"step": step, **totals.asDict()}
    stats_path = fs.new_attempt(f"{state_dir}/stats/step={step}")
    spark.createDataFrame([stats], STEP_STATS).coalesce(1).write.parquet(stats_path)
    return spark.read.parquet(path), stats


def _committed_step(spark, state_dir, step):
    """``(rows, totals)`` of a committed step, or None."""
    rows = fs.committed_attempt(spark, f"{state_dir}/q/step={step}")
    stats = fs.committed_attempt(spark, f"{state_dir}/stats/step={step}")
    if rows is None or stats is None:
        return None
    return spark.read.parquet(rows), spark.read.parquet(stats).first().asDict()


def trace(spark: SparkSession, state_dir: str, p: ExpansionParams) -> DataFrame:
    """Per committed step of an expansion: nonzero entries of q and their
    mass, the entries and mass kept by the truncation, and how many vertices
    (and users) reach the sweep's score threshold, read from the totals
    stored with each step, so it also describes a run that stopped early."""
    paths = []
    for t in range(1, p.steps + 1):
        path = fs.committed_attempt(spark, f"{state_dir}/stats/step={t}")
        if path is None or fs.committed_attempt(spark, f"{state_dir}/q/step={t}") is None:
            break
        paths.append(path)
    if not paths:
        return spark.createDataFrame([], STEP_STATS)
    return spark.read.schema(STEP_STATS).parquet(*paths)
