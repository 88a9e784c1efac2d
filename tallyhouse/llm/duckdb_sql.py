"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT} AS normal FROM documents) WINDOW same AS (PARTITION BY normal)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS run
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start, size,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) + 1)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT doc_id, item, unnest(range(start, start + len(run))) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
