"""DuckDB versions of the corpus queries expressible in SQL, over views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

from tallygrove.llm.columns import ALPHANUMERIC_WORD_PATTERN

_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '{ALPHANUMERIC_WORD_PATTERN}')"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (
        SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM (
            SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
                   unnest(range(start, start + size)) AS place
            FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           hits.doc_id IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
