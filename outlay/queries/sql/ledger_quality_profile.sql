SELECT
    ledger.quarter,
    count(*) AS records,
    count(*) FILTER (ledger.record_type NOT IN ('DETAIL', 'SUBTOTAL', 'GRAND TOTAL'))
        AS unknown_type,
    count(*) FILTER (p.organization = '') AS empty_organization,
    count(*) FILTER (p.vendor_name = '') AS empty_vendor,
    count(*) FILTER (p.category = '') AS empty_category,
    count(p.id) FILTER (p.year IS NULL) AS no_year,
    count(*) FILTER (p.amount = 0) AS zero_amount,
    count(*) FILTER (p.transaction_date = '') AS blank_date,
    count(*) FILTER (p.transaction_date <> '' AND p.paid_on IS NULL) AS unparsed_date,
    count(*) FILTER (p.starts_on > p.ends_on) AS reversed_period
FROM ledger LEFT JOIN payments p USING (id)
GROUP BY ledger.quarter
