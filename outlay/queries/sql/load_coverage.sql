WITH expected AS (
    SELECT concat(number // 4, 'Q', number % 4 + 1) AS quarter
    FROM range(2009 * 4 + 2, 2026 * 4) numbers (number)
),
loaded AS (
    SELECT quarter, count(*) AS all_rows, count(*) FILTER (record_type = 'DETAIL') AS detail_rows
    FROM ledger
    GROUP BY quarter
),
landed AS (
    SELECT file_name[:6] AS quarter, count(*) AS filed
    FROM filings
    WHERE regexp_matches(file_name, '[_-]detail\.csv$')
    GROUP BY ALL
)
SELECT
    quarter,
    coalesce(all_rows, 0) AS records,
    coalesce(detail_rows, 0) AS detail_records,
    coalesce(filed, 0) AS files,
    CASE
        WHEN expected.quarter IS NULL THEN 'unexpected'
        WHEN records > 0 THEN 'loaded'
        WHEN files > 0 THEN 'waiting'
        ELSE 'missing'
    END AS status
FROM expected FULL JOIN loaded USING (quarter) LEFT JOIN landed USING (quarter)
