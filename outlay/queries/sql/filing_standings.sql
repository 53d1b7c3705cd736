WITH placed AS (
    SELECT
        file_name,
        fetched_at,
        regexp_full_match(file_name, '[0-9]{4}Q[0-9]_revised_[0-9]+\.csv') AS is_revision,
        if(is_revision OR suffix(file_name, '_detail.csv'), 'official', 'legacy') AS feed,
        if(feed = 'official', regexp_extract(file_name, '^[0-9]{4}Q[0-9]'), file_name[:6])
            AS quarter,
        -- Cast to text, a header spells its byte order mark, quotes and padding as escapes.
        regexp_replace(header_bytes::VARCHAR, '\\x(EF|BB|BF|22|09|C2|A0)', ' ', 'g') AS names,
        regexp_matches(coalesce(names, ''), '(^|,) *AMOUNT *(,|$)') AS has_amount
    FROM filings
    WHERE is_revision OR regexp_matches(file_name, '[_-]detail\.csv$')
), latest AS (
    SELECT quarter, first(file_name ORDER BY fetched_at DESC, file_name DESC) AS revision
    FROM placed WHERE is_revision AND has_amount GROUP BY quarter
), sizes AS (
    SELECT file_name, count(*) AS size FROM filing_records GROUP BY file_name
)
SELECT
    file_name,
    feed,
    quarter,
    CASE
        WHEN NOT regexp_full_match(quarter, '[0-9]{4}Q[1-4]') THEN 'no_quarter'
        WHEN NOT has_amount THEN 'refused'
        WHEN revision <> file_name THEN 'superseded'
        ELSE 'current'
    END AS standing,
    if(standing = 'superseded', revision, NULL) AS superseded_by,
    coalesce(size, 0) AS records
FROM placed LEFT JOIN latest USING (quarter) LEFT JOIN sizes USING (file_name)
