"""SQL statements (DuckDB) for the calendar jobs over ``campaigns`` and
``site_stats``. Week rules: weeks start on Monday, week 1 starts on the
year's first Monday."""

CAMPAIGN_KEY_PARTS_SQL = """
SELECT campaign_id, split_part(campaign_key, '_', 1) AS start_part, split_part(campaign_key, '_', 2) AS end_part,
       regexp_extract(campaign_key, '^[^_]*_[^_]*_(.*)$', 1) AS token,
       split_part(campaign_key, '_', 1) || '_' || split_part(campaign_key, '_', 2) AS prefix
FROM campaigns"""

_START = """
WITH c AS (
  SELECT campaign_id,
         CASE WHEN regexp_matches(start_day, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN try_strptime(start_day, '%Y-%m-%d')::DATE END AS d
  FROM campaigns)"""

CAMPAIGN_DATES_NORMALIZED_SQL = _START + """
SELECT campaign_id, d AS start_date, strftime(d, '%Y-%m-%d') AS start_text FROM c"""

CAMPAIGN_START_WEEK_SQL = _START + """,
w AS (SELECT campaign_id, d, date_trunc('week', d)::DATE AS m FROM c),
y AS (SELECT *, year(m) AS wy,
             (dayofyear(m) - 1) // 7 + 1 AS wk FROM w),
f AS (SELECT *, (make_date(wy, 1, 1) + ((7 - isodow(make_date(wy, 1, 1)) + 1) % 7)::INT) AS fm FROM y)
SELECT campaign_id, wy::INT AS week_year, wk::INT AS week,
       CASE WHEN d IS NOT NULL THEN ((make_date(wy, 12, 31) - fm) // 7 + 1)::INT END AS weeks_in_year,
       CASE WHEN d IS NOT NULL THEN wy || '-' || wk END AS label
FROM f"""

_WEEK_START = """
CASE WHEN regexp_matches({c}, '^[0-9]{{1,4}}-[0-9]{{1,2}}$') THEN
  (SELECT CASE WHEN wk BETWEEN 1 AND ((make_date(yy, 12, 31) - fm) // 7 + 1) THEN fm + 7 * (wk - 1) END
   FROM (SELECT yy, wk, make_date(yy, 1, 1) + ((7 - isodow(make_date(yy, 1, 1)) + 1) % 7)::INT AS fm
         FROM (SELECT split_part({c}, '-', 1)::INT AS yy, split_part({c}, '-', 2)::INT AS wk)))
END"""

CAMPAIGN_WEEKS_SQL = f"""
WITH b AS (SELECT campaign_id, {_WEEK_START.format(c='start_week')} AS a,
                  {_WEEK_START.format(c='end_week')} AS z FROM campaigns),
m AS (SELECT campaign_id, unnest(generate_series(a, z, INTERVAL 7 DAY))::DATE AS mon FROM b
      WHERE a IS NOT NULL AND z IS NOT NULL AND a <= z)
SELECT campaign_id, year(mon) || '-' || ((dayofyear(mon) - 1) // 7 + 1) AS label FROM m"""

_MONTH_START = """
CASE WHEN regexp_matches({c}, '^[0-9]{{1,4}}-[0-9]{{1,2}}$')
      AND split_part({c}, '-', 2)::INT BETWEEN 1 AND 12 AND split_part({c}, '-', 1)::INT >= 1
THEN make_date(split_part({c}, '-', 1)::INT, split_part({c}, '-', 2)::INT, 1) END"""

CAMPAIGN_MONTHS_SQL = f"""
WITH b AS (SELECT campaign_id, {_MONTH_START.format(c='start_month')} AS a,
                  {_MONTH_START.format(c='end_month')} AS z FROM campaigns),
m AS (SELECT campaign_id, unnest(generate_series(a, z, INTERVAL 1 MONTH))::DATE AS f FROM b
      WHERE a IS NOT NULL AND z IS NOT NULL AND a <= z)
SELECT campaign_id, year(f) || '-' || month(f) AS label FROM m"""

SITE_STATS_PREVIOUS_DAY_SQL = """
WITH s AS (SELECT line_no, split_part(value, '|', 1) AS logdate FROM site_stats)
SELECT line_no, logdate,
       strftime(CASE WHEN regexp_matches(logdate, '^[0-9]{4}_[0-9]{2}_[0-9]{2}$')
                     THEN try_strptime(logdate, '%Y_%m_%d')::DATE END - 1, '%Y_%m_%d') AS previous_day
FROM s"""
