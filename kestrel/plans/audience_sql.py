"""SQL statements (DuckDB dialect, over a view ``feedback_log``) of what the
audience jobs return; the tests compare each job with its statement."""

# Unit-weight graph: compact edges, degrees, vertex count and volume, and the
# lazy walk matrix as (source -> target, factor) rows.
_GRAPH = """
e AS (SELECT item_id, user_id, count(*)::DOUBLE AS w FROM feedback_log GROUP BY item_id, user_id),
deg AS (SELECT 'item' AS kind, item_id AS vid, sum(w) AS d FROM e GROUP BY item_id
        UNION ALL SELECT 'user' AS kind, user_id AS vid, sum(w) AS d FROM e GROUP BY user_id),
g AS (SELECT count(*) AS n, sum(d) AS vol FROM deg),
lazy AS (SELECT kind AS s_kind, vid AS s_id, kind AS t_kind, vid AS t_id, 0.5 AS f FROM deg
         UNION ALL SELECT 'item', e.item_id, 'user', e.user_id, e.w / (2 * d.d)
           FROM e JOIN deg d ON d.kind = 'item' AND d.vid = e.item_id
         UNION ALL SELECT 'user', e.user_id, 'item', e.item_id, e.w / (2 * d.d)
           FROM e JOIN deg d ON d.kind = 'user' AND d.vid = e.user_id),
seeds AS (SELECT kind, vid, 1.0::DOUBLE AS mass FROM deg WHERE kind = 'item' AND vid BETWEEN 1 AND 36)
"""

_ONE_STEP = _GRAPH + """,
q AS (SELECT l.t_kind AS kind, l.t_id AS vid, sum(l.f * s.mass) AS mass
      FROM seeds s JOIN lazy l ON l.s_kind = s.kind AND l.s_id = s.vid GROUP BY ALL),
qs AS (SELECT q.kind, q.vid, q.mass, deg.d, q.mass / deg.d AS score, round(q.mass / deg.d, 12) AS sr
       FROM q JOIN deg USING (kind, vid) WHERE q.mass <> 0)
"""


def expansion_sql(k: int, epsilon: float, c4: float, weighted: bool = False,
                  users_only: bool = False, steps: int = 100) -> str:
    """The whole expansion as one recursive query: every step's q, then the
    sweep of every step, then the first accepted step's audience."""
    graph = _GRAPH
    if weighted:
        graph = graph.replace(
            "SELECT item_id, user_id, count(*)::DOUBLE AS w FROM feedback_log GROUP BY item_id, user_id",
            "SELECT item_id, user_id, sum(clicks)::DOUBLE AS w FROM feedback_log "
            "WHERE clicks > 0 GROUP BY item_id, user_id")
    thr = 12.0 / c4
    body = f"""WITH RECURSIVE {graph},
walk(step, kind, vid, mass) AS (
  SELECT 0, kind, vid, mass FROM seeds
  UNION ALL
  SELECT r.step + 1, l.t_kind, l.t_id, sum(l.f * r.mass)
  FROM walk r JOIN deg d ON d.kind = r.kind AND d.vid = r.vid
       JOIN lazy l ON l.s_kind = r.kind AND l.s_id = r.vid
  WHERE r.step < {steps} AND (r.step = 0 OR r.mass >= d.d * {epsilon})
  GROUP BY r.step + 1, l.t_kind, l.t_id
),
q AS (SELECT w.step, w.kind, w.vid, w.mass, d.d, round(w.mass / d.d, 12) AS sr
      FROM walk w JOIN deg d USING (kind, vid) WHERE w.step >= 1 AND w.mass <> 0),
s AS (SELECT step, count(*) AS s FROM q GROUP BY step),
ranked AS (
  SELECT q.*,
    row_number() OVER (PARTITION BY step ORDER BY sr DESC, kind, vid) AS rk,
    sum(d) OVER (PARTITION BY step ORDER BY sr DESC, kind, vid ROWS UNBOUNDED PRECEDING) AS volp,
    sum(CASE WHEN kind = 'user' THEN 1 ELSE 0 END)
      OVER (PARTITION BY step ORDER BY sr DESC, kind, vid ROWS UNBOUNDED PRECEDING) AS users
  FROM q),
acc AS (
  SELECT r.step, min(r.rk) AS p FROM ranked r JOIN s USING (step), g
  WHERE s.s >= {k} AND {k} < g.n
    AND ((s.s > {k} AND r.rk BETWEEN {k + 1} AND s.s) OR (s.s = {k} AND r.rk = {k}))
    AND r.users >= {k} AND r.volp >= 4 AND r.volp < g.vol * 5.0 / 6.0 AND r.sr >= {thr!r}
  GROUP BY r.step),
first_ok AS (SELECT a.step, a.p FROM acc a WHERE a.step = (SELECT min(step) FROM acc))
"""
    if users_only:
        return body + f"""SELECT users::INT AS rank, vid AS user_id, sr AS score, d AS degree, step::INT AS step
FROM ranked JOIN first_ok USING (step) WHERE rk <= p AND kind = 'user' AND users <= {k}"""
    return body + f"""SELECT rk::INT AS rank, kind, vid AS vertex_id, sr AS score, d AS degree, step::INT AS step
FROM ranked JOIN first_ok USING (step) WHERE rk <= {k}"""


FEEDBACK_AUDIENCE_EXPANSION_SQL = expansion_sql(500, 0.0001, 420000)
AUDIENCE_USERS_ONLY_SQL = expansion_sql(500, 0.0001, 420000, users_only=True)
CLICK_WEIGHTED_EXPANSION_SQL = expansion_sql(500, 0.0001, 420000, weighted=True)


def walk_sql(steps: int, epsilon: float | None) -> str:
    """Lazy walk for ``steps`` steps, optionally truncated after each step."""
    keep = "" if epsilon is None else f" AND (r.step = 0 OR r.mass >= d.d * {epsilon})"
    out_keep = "" if epsilon is None else f" AND w.mass >= d.d * {epsilon}"
    return f"""WITH RECURSIVE {_GRAPH},
walk(step, kind, vid, mass) AS (
  SELECT 0, kind, vid, mass FROM seeds
  UNION ALL
  SELECT r.step + 1, l.t_kind, l.t_id, sum(l.f * r.mass)
  FROM walk r JOIN deg d ON d.kind = r.kind AND d.vid = r.vid
       JOIN lazy l ON l.s_kind = r.kind AND l.s_id = r.vid
  WHERE r.step < {steps}{keep}
  GROUP BY r.step + 1, l.t_kind, l.t_id)
SELECT w.step::INT AS step, w.kind, w.vid AS vertex_id, round(w.mass, 12) AS mass
FROM walk w JOIN deg d USING (kind, vid) WHERE w.step >= 1 AND w.mass > 0{out_keep}"""


LAZY_WALK_PROPAGATION_SQL = walk_sql(3, None)
TRUNCATED_WALK_MASS_SQL = walk_sql(3, 0.0001)

WALK_COUNT_PROPAGATION_SQL = f"""WITH RECURSIVE {_GRAPH},
adj AS (SELECT 'item' AS s_kind, item_id AS s_id, 'user' AS t_kind, user_id AS t_id, w FROM e
        UNION ALL SELECT 'user', user_id, 'item', item_id, w FROM e),
walk(step, kind, vid, walks) AS (
  SELECT 0, kind, vid, mass FROM seeds
  UNION ALL
  SELECT r.step + 1, a.t_kind, a.t_id, sum(a.w * r.walks)
  FROM walk r JOIN adj a ON a.s_kind = r.kind AND a.s_id = r.vid
  WHERE r.step < 19 GROUP BY r.step + 1, a.t_kind, a.t_id)
SELECT step::INT AS step, kind, vid AS vertex_id, walks FROM walk WHERE step >= 1 AND walks > 0"""

SWEEP_PROFILE_SQL = "WITH " + _ONE_STEP + """
SELECT row_number() OVER w AS rank, kind, vid AS vertex_id, sr AS score,
       sum(d) OVER (w ROWS UNBOUNDED PRECEDING) AS volume,
       sum(CASE WHEN kind = 'user' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING)::BIGINT AS users
FROM qs WINDOW w AS (ORDER BY sr DESC, kind, vid)"""

TOP_VOLUME_SQL = "WITH " + _ONE_STEP + """,
r AS (SELECT row_number() OVER (ORDER BY sr DESC, kind, vid) AS rk, d FROM qs)
SELECT j.j::INT AS j, count(r.rk)::BIGINT AS vertices, coalesce(sum(r.d), 0)::DOUBLE AS volume
FROM (VALUES (10), (100), (1000)) j(j) LEFT JOIN r ON r.rk <= j.j GROUP BY j.j"""

WALK_VERTEX_SCORES_SQL = "WITH " + _ONE_STEP + """
SELECT deg.kind, deg.vid AS vertex_id, deg.d::BIGINT AS degree,
       round(coalesce(qs.mass, 0), 12) AS mass, round(coalesce(qs.mass, 0) / deg.d, 12) AS score
FROM deg LEFT JOIN qs USING (kind, vid)"""

TRANSITION_MATRIX_SQL = "WITH " + _GRAPH + """
SELECT t_kind AS row_kind, t_id AS row_id, s_kind AS col_kind, s_id AS col_id, round(f, 12) AS value
FROM lazy"""

FEEDBACK_ADJACENCY_SQL = """
WITH e AS (SELECT item_id, user_id, count(*)::DOUBLE AS w FROM feedback_log GROUP BY item_id, user_id)
SELECT 'item' AS a_kind, item_id AS a_id, 'user' AS b_kind, user_id AS b_id, w AS weight FROM e
UNION ALL SELECT 'user', user_id, 'item', item_id, w FROM e"""

VERTEX_DEGREES_SQL = """
SELECT 'item' AS kind, item_id AS vertex_id, count(*)::BIGINT AS degree,
       round(sum(coalesce(clicks, 0)), 9) AS weighted_degree FROM feedback_log GROUP BY item_id
UNION ALL
SELECT 'user', user_id, count(*)::BIGINT, round(sum(coalesce(clicks, 0)), 9) FROM feedback_log GROUP BY user_id"""

GRAPH_VOLUME_SQL = """
SELECT (count(DISTINCT item_id) + count(DISTINCT user_id))::BIGINT AS vertices,
       count(*)::BIGINT AS edges, (2 * count(*))::BIGINT AS volume,
       round(2 * coalesce(sum(clicks), 0), 9) AS weighted_volume
FROM feedback_log"""

SEED_VECTOR_SQL = """
SELECT DISTINCT item_id, 1.0::DOUBLE AS mass FROM feedback_log WHERE item_id BETWEEN 1 AND 36"""

GRAPH_VERTICES_SQL = """
SELECT 'item' AS kind, item_id AS vertex_id, min(logged_at) AS first_seen FROM feedback_log GROUP BY item_id
UNION ALL
SELECT 'user', user_id, min(logged_at) FROM feedback_log GROUP BY user_id"""


AUDIENCE_EXPANSION_TRACE_SQL = FEEDBACK_AUDIENCE_EXPANSION_SQL.split("first_ok AS")[0].rstrip().rstrip(",") + """,
last_step AS (SELECT coalesce((SELECT min(step) FROM acc), 100) AS last)
SELECT q.step::INT AS step, count(*)::BIGINT AS nonzero, round(sum(q.mass), 12) AS mass,
       count(*) FILTER (WHERE q.mass >= q.d * 0.0001)::BIGINT AS kept,
       round(coalesce(sum(q.mass) FILTER (WHERE q.mass >= q.d * 0.0001), 0), 12) AS kept_mass,
       count(*) FILTER (WHERE q.sr >= 12.0 / 420000)::BIGINT AS above_threshold,
       count(*) FILTER (WHERE q.sr >= 12.0 / 420000 AND q.kind = 'user')::BIGINT AS users_above_threshold
FROM q, last_step
WHERE q.step <= last_step.last
  AND (SELECT count(*) FROM deg WHERE kind = 'user') >= 500 AND 500 < (SELECT n FROM g)
GROUP BY q.step"""

AUDIENCE_HOLDOUT_LIFT_SQL = """
WITH early AS (SELECT item_id, user_id FROM feedback_log WHERE logged_at < TIMESTAMPTZ '2024-05-14 00:00:00+00'),
audience AS (""" + expansion_sql(500, 0.0001, 420000, users_only=True).replace("feedback_log", "early") + """),
back AS (SELECT DISTINCT user_id FROM feedback_log
         WHERE logged_at >= TIMESTAMPTZ '2024-05-14 00:00:00+00' AND item_id BETWEEN 1 AND 36),
judged AS (SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM audience) THEN 'audience' ELSE 'others' END AS grp,
                  user_id IN (FROM back) AS back FROM (SELECT DISTINCT user_id FROM early))
SELECT g.grp, count(user_id) AS users, count(CASE WHEN back THEN 1 END) AS returned,
       count(CASE WHEN back THEN 1 END) / nullif(count(user_id), 0) AS rate
FROM (VALUES ('audience'), ('others')) g(grp) LEFT JOIN judged USING (grp) GROUP BY g.grp"""
