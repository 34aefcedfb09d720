"""SQL statements (DuckDB) for the lookup jobs."""

MERGE_IDS_BY_TYPE_SQL = """
SELECT typeid, string_agg(metaid, ',' ORDER BY link_id) AS metaids
FROM type_links WHERE metaid IS NOT NULL GROUP BY typeid"""

WORK_HOURS_TOP_LOCATION_SQL = """
WITH r AS (
  SELECT device_id, hour, unnest(records) AS rec FROM device_hours),
p AS (
  SELECT device_id, string_split(rec, '_') AS parts FROM r
  WHERE hour BETWEEN 9 AND 17),
v AS (
  SELECT device_id, parts[1] || '_' || parts[2] AS place, parts[3]::DECIMAL(38, 0) AS c FROM p
  WHERE len(parts) = 3 AND regexp_matches(parts[3], '^[0-9]+$')),
best AS (
  SELECT device_id, arg_max(place, (c, place)) AS place FROM v WHERE c > 0 GROUP BY device_id)
SELECT d.device_id, coalesce(b.place, '') AS place
FROM (SELECT DISTINCT device_id FROM device_hours) d LEFT JOIN best b USING (device_id)"""

STAFF_NAMES_BY_AGE_SQL = """
SELECT trim(age) AS age, string_agg(name, '|' ORDER BY name) AS names
FROM staff WHERE age IS NOT NULL AND trim(age) <> '' GROUP BY trim(age)"""

UPPER_CASE_NAMES_SQL = "SELECT staff_id, upper(name) AS name_upper FROM staff"

AVERAGE_SALARY_AGGREGATE_SQL = "SELECT avg(salary)::DOUBLE AS average_salary FROM staff"
