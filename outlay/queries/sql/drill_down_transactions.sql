SELECT
    id, quarter, organization, fiscal_year, program, transaction_date, vendor_name,
    description, amount
FROM payments
WHERE organization ILIKE '%ar%' AND year = 2023 AND category = 'TRAVEL'
