SELECT
    vendor_name AS name,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    min(paid_on) AS first_date,
    max(paid_on) AS last_date
FROM named_payments
GROUP BY vendor_name
