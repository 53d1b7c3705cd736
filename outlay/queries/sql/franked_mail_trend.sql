SELECT
    year,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    count(DISTINCT nullif(organization, '')) AS offices
FROM reported
WHERE category ILIKE '%FRANKED%'
GROUP BY year
