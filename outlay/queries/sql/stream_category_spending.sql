SELECT
    year,
    category,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    max(quarter) AS latest_quarter
FROM reported
WHERE category <> ''
GROUP BY ALL
