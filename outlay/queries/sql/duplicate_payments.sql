SELECT
    organization,
    vendor_name,
    document,
    transaction_date,
    amount,
    count(*) AS copies,
    count(DISTINCT quarter) AS quarters,
    min(id) AS first_id,
    (amount * (count(*) - 1))::DECIMAL(28, 2) AS excess
FROM vouchered
GROUP BY organization, vendor_name, document, transaction_date, amount
HAVING count(*) > 1
