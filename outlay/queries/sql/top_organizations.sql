SELECT
    row_number() OVER (ORDER BY sum(amount) DESC, organization)::INTEGER AS position,
    organization,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions
FROM payments
WHERE organization <> ''
GROUP BY organization
QUALIFY position <= 50
