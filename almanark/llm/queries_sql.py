"""DuckDB equivalents of the jobs in :mod:`almanark.llm.queries` that can be expressed in SQL."""

TEXTS = "SELECT doc_id, source, coalesce(text, '') AS text FROM documents"

WORDS = rf"SELECT doc_id, source, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({TEXTS})"

EXACT_COPY_REPORT = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM ({TEXTS}) WINDOW same AS (PARTITION BY text)
"""

REPEATED_PASSAGE_REPORT = f"""
WITH texts AS MATERIALIZED ({WORDS}),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen
    FROM passages
),
covered AS (
    SELECT *, bool_or(seen) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
