"""SQL statements (DuckDB, over a view ``wine_lines``) for the wine jobs
that SQL can state exactly."""

# Points: exactly 12 ';' fields, each a decimal number once trimmed.
POINTS_CTE = r"""
parts AS (SELECT line_no, string_split(value, ';') AS f FROM wine_lines),
pts AS (
  SELECT line_no, trim(f[12])::DOUBLE AS label,
         list_transform(f[1:11], lambda p: trim(p)::DOUBLE) AS features
  FROM parts
  WHERE len(f) = 12
    AND list_bool_and(list_transform(f, lambda p:
          regexp_full_match(trim(p), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
sp AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || line_no), 1, 8))::BIGINT % 100 < 20
                 THEN 'test' ELSE 'train' END AS split
  FROM pts)
"""

STANDARDIZED_CTE = POINTS_CTE + """,
long AS (SELECT split, unnest(features) AS x, generate_subscripts(features, 1) AS k FROM sp),
st AS (SELECT k, avg(x) AS m, stddev_samp(x) AS s FROM long WHERE split = 'train' GROUP BY k),
agg AS (SELECT list(m ORDER BY k) AS ms, list(coalesce(s, 0) ORDER BY k) AS ss FROM st),
zs AS (
  SELECT line_no, split, label,
         list_transform(features, lambda x, i: CASE WHEN ss[i] = 0 THEN 0.0 ELSE (x - ms[i]) / ss[i] END) AS z
  FROM sp, agg)
"""

WINE_LABELED_POINTS_SQL = "WITH " + POINTS_CTE + "SELECT line_no, label, features FROM pts"

WINE_FEATURE_STATS_SQL = "WITH " + POINTS_CTE + """,
vals AS (SELECT list_append(features, label) AS v FROM pts),
long AS (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS k FROM vals)
SELECT k::INT AS index, min(x) AS min, max(x) AS max, avg(x) AS mean, var_samp(x) AS variance
FROM long GROUP BY k"""

WINE_TRAIN_TEST_SPLIT_SQL = "WITH " + POINTS_CTE + "SELECT line_no, split FROM sp"

WINE_STANDARDIZED_SQL = "WITH " + STANDARDIZED_CTE + "SELECT line_no, split, label, z FROM zs"

SULPHATES_LINE_FIT_SQL = "WITH RECURSIVE " + POINTS_CTE + """,
xy AS (SELECT features[10] AS x, label AS y FROM pts),
mom AS (SELECT avg(x) AS mx, avg(x * x) AS mxx, avg(y) AS my, avg(x * y) AS mxy, avg(y * y) AS myy FROM xy),
g(step, w, b) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT step + 1, w - 0.01 * 2 * (w * mxx + b * mx - mxy), b - 0.01 * 2 * (w * mx + b - my)
  FROM g, mom WHERE step < 1000)
SELECT step::INT AS step, w, b,
       (SELECT avg((g.w * x + g.b - y) * (g.w * x + g.b - y)) FROM xy) AS loss
FROM g WHERE step > 0 AND step % 10 = 0"""
