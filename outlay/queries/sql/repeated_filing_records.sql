WITH held AS (
    SELECT
        file_name,
        count(*) AS copies,
        nullif(first(file_name) OVER (PARTITION BY record_bytes ORDER BY fetched_at, file_name), file_name)
            AS origin
    FROM filing_records JOIN filings USING (file_name)
    WHERE regexp_matches(file_name, '[_-]detail\.csv$')
        -- Commas, quotes, spaces and tabs alone do not make a record.
        AND NOT regexp_full_match(hex(record_bytes), '(2C|22|20|09)*')
    GROUP BY file_name, fetched_at, record_bytes
), by_origin AS (
    SELECT file_name, origin, sum(copies) AS copies, count(*) AS different FROM held GROUP BY ALL
)
SELECT
    file_name,
    sum(copies) AS records,
    sum(copies - different) AS repeated_within,
    sum(if(origin IS NULL, 0, copies)) AS seen_earlier,
    first(origin ORDER BY copies DESC, origin) FILTER (origin IS NOT NULL) AS mostly_from
FROM by_origin
GROUP BY file_name
