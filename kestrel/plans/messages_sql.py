"""SQL statements (DuckDB, over a view ``messages``) for the message jobs
that need no term hashing."""

# label = first tab field trimmed; text = the other fields joined by spaces.
PARSED_CTE = r"""
p AS (SELECT msg_id, string_split(line, chr(9)) AS f FROM messages),
parsed AS (SELECT msg_id, trim(f[1]) AS label, CASE WHEN trim(f[1]) = 'ham' THEN 0 ELSE 1 END AS y,
                  array_to_string(f[2:], ' ') AS text FROM p)
"""
TOKENS_CTE = PARSED_CTE + r""",
tok AS (SELECT msg_id, y, regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+|[^\s\p{L}\p{M}\p{Nd}]') AS tokens
        FROM parsed),
clean AS (SELECT msg_id, y, list_filter(tokens, lambda t: regexp_full_match(t, '[\p{L}\p{Nd}]{2,}')) AS tokens
          FROM tok)
"""

MESSAGE_LABELS_PARSED_SQL = "WITH " + PARSED_CTE + "SELECT msg_id, label, y::INT AS y, text FROM parsed"

MESSAGE_TOKENS_SQL = "WITH " + TOKENS_CTE + "SELECT msg_id, tokens FROM tok"

MESSAGE_CLEAN_TOKENS_SQL = "WITH " + TOKENS_CTE + "SELECT msg_id, tokens FROM clean"

MESSAGE_STRATIFIED_SPLIT_SQL = "WITH " + PARSED_CTE + """
SELECT y::INT AS y,
       CASE WHEN ('0x' || substr(md5('42:' || y || ':' || msg_id), 1, 8))::BIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split,
       count(*)::BIGINT AS rows
FROM parsed GROUP BY ALL"""


MESSAGE_LEMMA_VOCABULARY_SQL = "WITH " + TOKENS_CTE + r""",
words AS (SELECT msg_id, y, unnest(tokens) AS form FROM tok),
lemmas AS (SELECT msg_id, y, coalesce(lemma, form) AS lemma FROM words LEFT JOIN lemma_lexicon USING (form))
SELECT lemma, count(*) AS occurrences, count(DISTINCT CASE WHEN y = 0 THEN msg_id END) AS ham_messages,
       count(DISTINCT CASE WHEN y = 1 THEN msg_id END) AS spam_messages,
       ln(((SELECT count(*) FROM messages) + 1) / (count(DISTINCT msg_id) + 1)) AS idf
FROM lemmas WHERE regexp_full_match(lemma, '[\p{L}\p{Nd}]{2,}') AND lemma NOT IN (SELECT word FROM stop_words)
GROUP BY lemma"""
