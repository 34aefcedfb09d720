"""SQL statements (DuckDB) for the ingest jobs."""

_STUDENT_FIELDS = [
    ("school", "s"), ("sex", "s"), ("age", "i"), ("address", "s"), ("famsize", "s"), ("pstatus", "s"),
    ("medu", "i"), ("fedu", "i"), ("mjob", "s"), ("fjob", "s"), ("reason", "s"), ("guardian", "s"),
    ("traveltime", "i"), ("studytime", "i"), ("failures", "i"), ("schoolsup", "s"), ("famsup", "s"),
    ("paid", "s"), ("activities", "s"), ("nursery", "s"), ("higher", "s"), ("internet", "s"),
    ("romantic", "s"), ("famrel", "i"), ("freetime", "i"), ("goout", "i"), ("dalc", "i"), ("walc", "i"),
    ("health", "i"), ("absences", "i"), ("g1", "i"), ("g2", "i"), ("g3", "i")]


def _student_sql() -> str:
    cols, checks = [], ["len(f) >= 33"]
    for k, (name, kind) in enumerate(_STUDENT_FIELDS, start=1):
        field = f"replace(f[{k}], '\"', '')"
        if kind == "i":
            cols.append(f"TRY_CAST({field} AS INTEGER) AS {name}")
            checks.append(f"regexp_full_match({field}, '-?[0-9]+') AND TRY_CAST({field} AS INTEGER) IS NOT NULL")
        else:
            cols.append(f"{field} AS {name}")
    return (f"WITH p AS (SELECT line_no, string_split(value, ';') AS f FROM student_lines)\n"
            f"SELECT line_no, {', '.join(cols)} FROM p WHERE {' AND '.join('(' + c + ')' for c in checks)}")


STUDENT_RECORDS_INGEST_SQL = _student_sql()

MESSAGE_LINES_GZIP_ROUNDTRIP_SQL = "SELECT line AS value FROM messages"

SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT staff_id AS key, name AS value FROM staff"

SITE_STATS_TO_JDBC_SQL = r"""
WITH p AS (SELECT string_split(value, '|') AS f FROM site_stats)
SELECT f[1] AS logdate, f[2]::INTEGER AS pv, f[3]::INTEGER AS reguser, f[4]::INTEGER AS ip, f[5]::INTEGER AS jumper
FROM p
WHERE len(f) = 5
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL"""

JDBC_PARTITIONED_READ_SQL = "SELECT staff_id, name, age, salary FROM staff"

# A profile line counts as a record when it is one JSON object.
_PROFILES = r"""
p AS (SELECT line_no, value, json_valid(value) AND json_type(value) = 'OBJECT' AS obj FROM profiles),
r AS (
  SELECT line_no,
    CASE WHEN json_type(value, '$._id') = 'VARCHAR' THEN value ->> '$._id' END AS _id,
    CASE WHEN json_type(value, '$.about') = 'VARCHAR' THEN value ->> '$.about' END AS about,
    CASE WHEN json_type(value, '$.address') = 'VARCHAR' THEN value ->> '$.address' END AS address,
    CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.age' AS INTEGER) END AS age,
    CASE WHEN json_type(value, '$.company') = 'VARCHAR' THEN value ->> '$.company' END AS company,
    CASE WHEN json_type(value, '$.email') = 'VARCHAR' THEN value ->> '$.email' END AS email,
    CASE WHEN json_type(value, '$.eyeColor') = 'VARCHAR' THEN value ->> '$.eyeColor' END AS eyeColor,
    CASE WHEN json_type(value, '$.favoriteFruit') = 'VARCHAR' THEN value ->> '$.favoriteFruit' END AS favoriteFruit,
    CASE WHEN json_type(value, '$.gender') = 'VARCHAR' THEN value ->> '$.gender' END AS gender,
    CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value ->> '$.name' END AS name,
    CASE WHEN json_type(value, '$.phone') = 'VARCHAR' THEN value ->> '$.phone' END AS phone,
    CASE WHEN json_type(value, '$.registered') = 'VARCHAR'
          AND regexp_full_match(value ->> '$.registered', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
         THEN try_strptime(replace(value ->> '$.registered', 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS registered,
    CASE WHEN json_type(value, '$.tags') = 'ARRAY'
         THEN from_json(value -> '$.tags', '["VARCHAR"]') END AS tags
  FROM p WHERE obj)
"""

PROFILE_RECORDS_SQL = "WITH " + _PROFILES + "SELECT * FROM r"

PROFILE_JSON_INGEST_SQL = "WITH " + _PROFILES + """
SELECT (SELECT count(*) FROM profiles)::BIGINT AS lines, count(*)::BIGINT AS records,
       ((SELECT count(*) FROM profiles) - count(*))::BIGINT AS malformed,
       count(*) FILTER (WHERE registered > TIMESTAMPTZ '2014-08-26 00:00:00+00')::BIGINT AS after_cutoff
FROM r"""


def _column_profile_sql(table: str) -> str:
    """The profile of one table: its header's fields, each with the values at its place."""
    return f"""
SELECT '{table}' AS source, h.position::INT AS position, h.name, count(d.f) AS rows,
       count(nullif(trim(d.f[h.position]), '')) AS filled,
       count(CASE WHEN regexp_full_match(trim(d.f[h.position]), '-?[0-9]+([.][0-9]+)?') THEN 1 END) AS numbers,
       count(DISTINCT nullif(trim(d.f[h.position]), '')) AS distinct_values
FROM (SELECT unnest(range(1, len(f) + 1)) AS position, trim(unnest(f)) AS name
      FROM (SELECT string_split(arg_min(replace(value, '"', ''), line_no), ';') AS f FROM {table})) h
LEFT JOIN (SELECT string_split(replace(value, '"', ''), ';') AS f FROM {table}
           WHERE trim(replace(value, '"', '')) <> ''
             AND replace(value, '"', '') <> (SELECT arg_min(replace(value, '"', ''), line_no) FROM {table})) d ON true
GROUP BY h.position, h.name"""


DELIMITED_COLUMN_PROFILE_SQL = _column_profile_sql("wine_lines") + " UNION ALL " + _column_profile_sql("student_lines")

PROFILE_MASTER_RECORDS_SQL = "WITH " + _PROFILES + """
SELECT _id, count(*) AS versions, max(line_no) AS last_line, """ + ", ".join(
    f"arg_max({c}, line_no) FILTER ({c} IS NOT NULL) AS {c}" for c in (
        "about", "address", "age", "company", "email", "eyeColor", "favoriteFruit", "gender", "name", "phone",
        "registered", "tags")) + " FROM r WHERE _id IS NOT NULL GROUP BY _id"
