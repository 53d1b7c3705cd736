-- What `benchmark_overlaps` returns, by joining every run of words instead of searching.
WITH texts AS MATERIALIZED (
    SELECT
        * EXCLUDE (text),
        row_number() OVER () AS row_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
windows AS MATERIALIZED (
    SELECT item, width, unnest([
        array_to_string(words[place : place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE item IS NOT NULL)
    WHERE width > 0
),
runs AS (
    SELECT row_id, width, unnest(starts) AS place, unnest([
        array_to_string(words[start : start + width - 1], ' ') FOR start IN starts
    ]) AS passage
    FROM (
        SELECT *, range(1, len(words) - width + 2) AS starts
        FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
        WHERE item IS NULL
    )
),
hits AS (
    SELECT row_id, item, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (width, passage)
),
totals AS (
    SELECT row_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE item IS NULL
