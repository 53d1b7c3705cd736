WITH bags AS (
    SELECT file_name, record_bytes, count(*) AS copies, min(record_id) AS first_id
    FROM filing_records JOIN filings USING (file_name)
    GROUP BY ALL
),
revisions AS (
    SELECT file_name AS revision
    FROM filings
    WHERE regexp_full_match(file_name, '[0-9]{4}Q[0-9]_revised_[0-9]+\.csv')
),
original AS (
    SELECT * FROM revisions JOIN bags ON file_name = revision[:6] || '_detail.csv'
),
revised AS (
    SELECT * FROM revisions JOIN bags ON file_name = revision
)
SELECT
    revision,
    coalesce(revised.first_id, original.first_id) AS record_id,
    coalesce(original.copies, 0) AS original_count,
    coalesce(revised.copies, 0) AS revised_count
FROM original FULL JOIN revised USING (revision, record_bytes)
WHERE original_count <> revised_count
