"""DuckDB reference queries for validating Spark results, run on views named after the tables."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
), windows AS (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND len(run) = least(n, 13)
), hits AS (
    SELECT doc_id, w.item_id::TEXT AS item, unnest(range(place, place + width)) AS place
    FROM runs d, (SELECT DISTINCT len(run) AS width FROM windows), windows w
    WHERE doc_id IS NOT NULL AND len(d.run) >= width AND d.run[:width] = w.run
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
"""
