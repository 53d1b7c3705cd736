SELECT
    office,
    sum(amount)::DECIMAL(28, 2) AS total_spending,
    min(year) AS first_year,
    max(year) AS last_year
FROM member_payments
WHERE year IS NOT NULL AND office ILIKE '%ar%'
GROUP BY office
