"""SQL statements (DuckDB, over a view ``sparse_rows``) for the matrix jobs."""

# Parsed matrix: row ids of lines whose first token is an integer, and the
# summed (i, j) entries of well-formed 'j:v' tokens with 0 <= j < 5000.
MATRIX_CTES = r"""
t AS (SELECT line_no, string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS toks
      FROM sparse_rows),
l AS (SELECT line_no, toks[1]::BIGINT AS i, toks FROM t WHERE regexp_matches(toks[1], '^[+-]?[0-9]+$')),
rowids AS (SELECT DISTINCT i FROM l),
tok AS (SELECT line_no, i, unnest(toks[2:]) AS tok FROM l),
cells AS (
  SELECT line_no, i, split_part(tok, ':', 1)::INT AS j, substr(tok, instr(tok, ':') + 1)::DOUBLE AS v FROM tok
  WHERE regexp_matches(tok, '^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND TRY_CAST(split_part(tok, ':', 1) AS INT) BETWEEN 0 AND 4999),
entries AS (SELECT i, j, sum(v) AS v FROM cells GROUP BY i, j HAVING abs(sum(v)) >= 1e-9)
"""

SPARSE_ROWS_TO_ENTRIES_SQL = "WITH " + MATRIX_CTES + "SELECT i, j, round(v, 9) AS v FROM entries"

SPARSE_MATRIX_SUMMARY_SQL = "WITH " + MATRIX_CTES + """
SELECT (SELECT count(*) FROM rowids)::BIGINT AS rows, 5000 AS cols,
       (SELECT count(*) FROM entries)::BIGINT AS entries,
       round(coalesce((SELECT sum(v) FROM entries), 0), 9) AS total"""

SPARSE_ROW_SUMS_SQL = "WITH " + MATRIX_CTES + """
SELECT r.i, round(coalesce(sum(e.v), 0), 9) AS total, count(e.v)::BIGINT AS entries
FROM rowids r LEFT JOIN entries e USING (i) GROUP BY r.i"""

SPARSE_COLUMN_SUMS_SQL = "WITH " + MATRIX_CTES + """
SELECT c.j::INT AS j, round(coalesce(sum(e.v), 0), 9) AS total
FROM range(5000) c(j) LEFT JOIN entries e ON e.j = c.j GROUP BY c.j"""

SPARSE_GRAM_MATRIX_SQL = "WITH " + MATRIX_CTES + """
SELECT a.j::INT AS j1, b.j::INT AS j2, round(sum(a.v * b.v), 9) AS v
FROM entries a JOIN entries b USING (i) GROUP BY a.j, b.j"""

SIMILAR_MATRIX_COLUMNS_SQL = "WITH " + MATRIX_CTES + """,
lengths AS (SELECT j, sqrt(sum(v * v)) AS d FROM entries GROUP BY j),
unit AS (SELECT i, j, v / d AS v FROM entries JOIN lengths USING (j)),
pairs AS (SELECT a.j, b.j AS neighbour, sum(a.v * b.v) AS cosine
          FROM unit a JOIN unit b ON a.i = b.i AND a.j <> b.j GROUP BY a.j, b.j),
ranked AS (SELECT *, row_number() OVER (PARTITION BY j ORDER BY round(cosine, 12) DESC, neighbour) AS rank
           FROM pairs WHERE round(cosine, 12) > 0)
SELECT j, rank::INT AS rank, neighbour, cosine FROM ranked WHERE rank <= 10"""
