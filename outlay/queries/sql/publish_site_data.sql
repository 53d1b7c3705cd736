WITH vendors AS (
    SELECT sum(amount) AS amount FROM named_payments GROUP BY vendor_name ORDER BY 1 DESC LIMIT 200
),
offices AS (
    SELECT sum(amount) AS amount
    FROM member_payments
    WHERE year IS NOT NULL
    GROUP BY office
    ORDER BY 1 DESC
    LIMIT 500
),
outputs (output, entries, spent) AS (
    SELECT 'summary', 1, sum(amount) FROM payments
    UNION ALL SELECT 'annual_spending', count(DISTINCT year), sum(amount) FROM reported
    UNION ALL SELECT 'category_spending', count(DISTINCT (year, category)), sum(amount)
        FROM reported WHERE category <> ''
    UNION ALL SELECT 'quarterly_spending', count(DISTINCT quarter), sum(amount) FROM payments
    UNION ALL SELECT 'categories', count(DISTINCT category), sum(amount)
        FROM payments WHERE category <> ''
    UNION ALL SELECT 'top_vendors', count(*), sum(amount) FROM vendors
    UNION ALL SELECT 'member_offices', count(*), sum(amount) FROM offices
    UNION ALL SELECT 'exports', count(DISTINCT year), NULL FROM reported
    UNION ALL SELECT 'yearly_csv', count(*), sum(amount) FROM reported
    UNION ALL SELECT 'master_csv', count(*), sum(amount) FROM payments
)
SELECT output, entries, if(output = 'exports', NULL, coalesce(spent, 0))::DECIMAL(28, 2) AS total
FROM outputs
