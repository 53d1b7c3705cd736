SELECT program, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS transactions
FROM payments
WHERE program <> ''
GROUP BY program
