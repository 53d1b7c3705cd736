SELECT
    file_name,
    if(suffix(file_name, '_detail.csv'), 'official', 'legacy') AS feed,
    if(feed = 'official', regexp_extract(file_name, '^[0-9]{4}Q[0-9]'), file_name[:6]) AS quarter,
    count(record_id) AS records,
    (coalesce(octet_length(header_bytes) + 1, 0) + coalesce(sum(octet_length(record_bytes) + 1), 0))
        ::BIGINT AS size_bytes
FROM filings LEFT JOIN filing_records USING (file_name)
WHERE regexp_matches(file_name, '[_-]detail\.csv$')
GROUP BY file_name, header_bytes
