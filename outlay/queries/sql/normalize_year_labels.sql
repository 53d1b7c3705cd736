SELECT
    fiscal_year,
    year,
    coalesce(year BETWEEN 2005 AND 2026, false) AS in_range,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions
FROM payments
GROUP BY ALL
