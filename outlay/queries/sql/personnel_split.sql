SELECT
    quarter,
    sum(if(category = 'PERSONNEL COMPENSATION', amount, 0))::DECIMAL(28, 2) AS personnel,
    sum(if(category = 'PERSONNEL COMPENSATION', 0, amount))::DECIMAL(28, 2) AS non_personnel,
    personnel::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS personnel_share
FROM payments
GROUP BY quarter
