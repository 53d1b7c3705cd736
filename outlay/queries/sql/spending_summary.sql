SELECT
    count(*) AS total_records,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spending,
    count(DISTINCT organization) AS total_organizations,
    count(DISTINCT nullif(vendor_name, '')) AS total_vendors,
    min(nullif(quarter, '')) AS first_quarter,
    max(nullif(quarter, '')) AS last_quarter
FROM payments
