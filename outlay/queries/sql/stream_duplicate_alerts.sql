SELECT
    organization,
    vendor_name,
    document,
    transaction_date,
    amount,
    row_number() OVER (PARTITION BY organization, vendor_name, document, transaction_date, amount)
        AS copy_no
FROM vouchered
QUALIFY copy_no > 1
