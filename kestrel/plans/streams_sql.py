"""SQL statements (DuckDB) for the streaming jobs: each equals the same
aggregate over the whole table as a batch."""

STREAMING_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(line, ' ')) AS word FROM messages)
SELECT word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY word"""

STREAMING_CLICKS_PER_ITEM_SQL = """
SELECT item_id, count(*)::BIGINT AS rows, round(sum(clicks), 9) AS clicks, max(logged_at) AS last_seen
FROM feedback_log GROUP BY item_id"""

STREAMING_USER_SESSIONS_SQL = """
WITH marked AS (SELECT *, coalesce(logged_at - lag(logged_at) OVER user_rows >= INTERVAL 30 MINUTE, true) AS starts
                FROM feedback_log WINDOW user_rows AS (PARTITION BY user_id ORDER BY logged_at)),
cut AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY logged_at) AS session FROM marked)
SELECT user_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS rows,
       count(DISTINCT item_id) AS items, sum(clicks) AS clicks
FROM cut GROUP BY user_id, session"""
