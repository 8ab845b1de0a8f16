"""DuckDB SQL equivalents of the :mod:`crosstide.llm.queries` reports that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
        SELECT id, is_item, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (
            SELECT doc_id AS id, false AS is_item, text FROM documents
            UNION ALL SELECT item_id, true, text FROM benchmark)),
    placed AS (
        SELECT id, is_item, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
    runs AS MATERIALIZED (
        SELECT *, list(word) OVER w AS run FROM placed
        WINDOW w AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
    windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n, 10)),
    stretches AS (
        SELECT id, place, run[:width] AS run
        FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item),
    hits AS (SELECT id, item_id, unnest(range(place, place + len(run))) AS word FROM stretches JOIN windows USING (run))
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
