SELECT
    row_number() OVER (ORDER BY sum(amount) DESC, category)::INTEGER AS position,
    category,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions
FROM payments
WHERE category <> ''
GROUP BY category
