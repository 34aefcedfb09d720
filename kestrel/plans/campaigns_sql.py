"""SQL statements (DuckDB) for the campaign delivery jobs."""

CAMPAIGN_DELIVERY_REPORT_SQL = """
WITH booked AS (SELECT campaign_id, TRY_CAST(split_part(campaign_key, '_', 1) AS DATE) AS start_date,
                       TRY_CAST(split_part(campaign_key, '_', 2) AS DATE) AS end_date FROM campaigns),
ids AS (SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM export_rows),
r AS (SELECT campaign_id, action, coalesce(std_cnt, 0) AS n, try_strptime(std_time[1:8], '%Y%m%d')::DATE AS day FROM export_rows)
SELECT campaign_id, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
       coalesce(sum(n) FILTER (action = 'imp'), 0)::BIGINT AS impressions,
       coalesce(sum(n) FILTER (action = 'clk'), 0)::BIGINT AS clicks,
       coalesce(sum(n) FILTER (action = 'conv'), 0)::BIGINT AS conversions,
       coalesce(sum(n), 0)::BIGINT AS delivered,
       coalesce(sum(n) FILTER (day BETWEEN start_date AND end_date), 0)::BIGINT AS in_flight,
       coalesce(sum(n) FILTER (action = 'clk'), 0) / nullif(sum(n) FILTER (action = 'imp'), 0) AS click_rate
FROM ids LEFT JOIN booked USING (campaign_id) LEFT JOIN r USING (campaign_id) GROUP BY campaign_id"""

CAMPAIGN_TYPICAL_COUNTS_SQL = """
SELECT campaign_id, action, count(*) AS rows, avg(std_cnt) AS average,
       exp(avg(CASE WHEN std_cnt > 0 THEN ln(std_cnt) END)) AS geometric_mean
FROM export_rows GROUP BY campaign_id, action"""

CAMPAIGN_INDEX_EXPORT_SQL = """
SELECT 'campaign_std_' || campaign_id AS index, count(*)::BIGINT AS documents,
       count(DISTINCT "offset")::BIGINT AS routings, sum(std_cnt)::BIGINT AS cnt_sum
FROM export_rows GROUP BY campaign_id"""

EXPORT_INDEX_REFRESH_SQL = """
SELECT campaign_id, count(*) AS rows, count(DISTINCT batch_no) AS batches, sum(std_cnt)::BIGINT AS cnt_sum,
       max(batch_no) >= 'b20240501' AS refreshed
FROM export_rows GROUP BY campaign_id"""
