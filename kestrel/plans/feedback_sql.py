"""SQL statements (DuckDB, over a view ``feedback_log``) for the feedback
reporting jobs."""

CLICKS_PER_ITEM_SQL = """
SELECT item_id, count(*)::BIGINT AS rows, round(sum(clicks), 9) AS clicks
FROM feedback_log GROUP BY item_id"""

CLICK_TOTALS_SQL = """
SELECT count(*)::BIGINT AS rows, count(clicks)::BIGINT AS clicked,
       round(sum(clicks), 9) AS total, round(avg(clicks), 12) AS mean
FROM feedback_log"""

USERS_PER_ITEM_SQL = """
SELECT item_id, list_sort(list(user_id)) AS users, count(DISTINCT user_id)::BIGINT AS n_users,
       (SELECT count(DISTINCT item_id) FROM feedback_log)::BIGINT AS groups
FROM feedback_log GROUP BY item_id"""

TOP_ITEMS_BY_CLICKS_SQL = """
SELECT row_number() OVER (ORDER BY clicks DESC, item_id)::INT AS rank, item_id, round(clicks, 9) AS clicks
FROM (SELECT item_id, sum(clicks) AS clicks FROM feedback_log WHERE clicks IS NOT NULL GROUP BY item_id)
ORDER BY clicks DESC, item_id LIMIT 100"""

LATEST_FEEDBACK_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY logged_at DESC, item_id, user_id, clicks NULLS LAST, tag NULLS LAST)::INT
         AS position, item_id, user_id, tag, clicks, logged_at
FROM feedback_log
ORDER BY logged_at DESC, item_id, user_id, clicks NULLS LAST, tag NULLS LAST LIMIT 20"""

DAILY_ITEM_FEEDBACK_SQL = """
SELECT item_id, (logged_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS rows,
       count(DISTINCT user_id)::BIGINT AS users, round(sum(clicks), 9) AS clicks
FROM feedback_log GROUP BY ALL"""

USER_ACTIVE_HOURS_SQL = """
WITH s AS (
  SELECT user_id, (logged_at AT TIME ZONE 'UTC')::DATE AS day,
         min(hour(logged_at AT TIME ZONE 'UTC')) AS a, max(hour(logged_at AT TIME ZONE 'UTC')) AS b
  FROM feedback_log GROUP BY ALL)
SELECT user_id, day, lpad(h::VARCHAR, 2, '0') AS hour FROM s, range(a, b + 1) t(h)"""

MONTH_RANGE_READ_SQL = """
SELECT year(logged_at AT TIME ZONE 'UTC') || '-' || month(logged_at AT TIME ZONE 'UTC') AS month,
       count(*)::BIGINT AS rows, round(sum(clicks), 9) AS clicks
FROM feedback_log
WHERE (logged_at AT TIME ZONE 'UTC') >= TIMESTAMP '2024-03-01'
  AND (logged_at AT TIME ZONE 'UTC') < TIMESTAMP '2024-05-01'
GROUP BY 1"""

ITEM_UPLOAD_LISTS_SQL = """
WITH latest AS (SELECT item_id, user_id, max(logged_at) AS seen FROM feedback_log GROUP BY item_id, user_id),
placed AS (SELECT item_id, user_id, row_number() OVER (PARTITION BY item_id ORDER BY seen DESC, user_id) AS place FROM latest)
SELECT item_id, ((place - 1) // 1000 + 1)::INT AS part, count(*)::INT AS n_users, list(user_id ORDER BY place) AS users
FROM placed GROUP BY ALL"""

USER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', logged_at AT TIME ZONE 'UTC')::DATE AS week FROM feedback_log),
cohorts AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT cohort, ((week - cohort) // 7)::INT AS weeks_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS rate
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, week, cohort_users"""
