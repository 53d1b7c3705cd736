SELECT
    year, organization, fiscal_year, program, category, transaction_date, vendor_name,
    start_date, end_date, description, amount, document
FROM reported
