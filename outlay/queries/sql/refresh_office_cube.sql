SELECT
    office,
    year,
    category,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'updated', 'unchanged')) AS change
FROM (SELECT *, quarter = (SELECT max(quarter) FROM ledger) AS is_new FROM cell_payments)
GROUP BY ALL
