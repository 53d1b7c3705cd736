SELECT
    id,
    if(data_source = 'LEGACY', 'legacy', 'official') AS feed,
    quarter,
    organization,
    fiscal_year,
    year,
    record_type,
    try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS transaction_date,
    try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
    ledger.transaction_date AS transaction_date_text,
    ledger.start_date AS start_date_text,
    ledger.end_date AS end_date_text,
    amount
FROM ledger
