SELECT
    row_number() OVER (ORDER BY sum(amount) DESC, organization, fiscal_year)::INTEGER AS position,
    organization,
    fiscal_year,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions
FROM payments
WHERE program ILIKE '%REPRESENTATIONAL%'
GROUP BY organization, fiscal_year
QUALIFY position <= 100
