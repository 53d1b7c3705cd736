SELECT
    quarter,
    CASE
        WHEN fiscal_year = '' THEN 'no_label'
        WHEN year IS NULL THEN 'no_year'
        WHEN year NOT BETWEEN 2005 AND 2026 THEN 'out_of_range'
        ELSE 'reported'
    END AS bucket,
    count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS total
FROM payments
GROUP BY ALL
