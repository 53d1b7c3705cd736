-- Views that the other files in this folder select from.
WITH ledger AS (
    SELECT
        id,
        coalesce(COLUMNS(* EXCLUDE (id, amount)), ''),
        coalesce(amount, 0)::DECIMAL(18, 2) AS amount,
        try_cast(regexp_extract(spending_ledger.fiscal_year, '[0-9]{4}') AS INTEGER) AS year
    FROM spending_ledger
),
payments AS (
    SELECT
        *,
        regexp_full_match(quarter, '[0-9]{4}Q[1-4]') AS in_calendar,
        try_cast(quarter[:4] AS INTEGER) AS filed_year,
        try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS paid_on,
        try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS starts_on,
        try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS ends_on
    FROM ledger
    WHERE record_type = 'DETAIL'
),
reported AS (
    SELECT * FROM payments WHERE year BETWEEN 2005 AND 2026
),
member_payments AS (
    SELECT *, organization AS office
    FROM payments
    WHERE organization <> '' AND (program ILIKE '%REPRESENTATIONAL%' OR program ILIKE '%MEMBER%')
),
cell_payments AS (
    SELECT * FROM member_payments WHERE year BETWEEN 2016 AND 2025 AND category <> ''
),
cells AS (
    SELECT office, year, category, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS transactions
    FROM cell_payments
    GROUP BY ALL
),
-- DuckDB divides decimals as doubles, so quotients are rounded in whole cents.
peer_averages AS (
    SELECT
        *,
        ((2 * (total * 100)::HUGEINT + sign(total) * num_offices) // (2 * num_offices) * 0.01)
            ::DECIMAL(28, 2) AS average
    FROM (
        SELECT year, category, sum(total)::DECIMAL(28, 2) AS total, count(*) AS num_offices
        FROM cells
        GROUP BY ALL
    )
),
office_years AS (
    SELECT
        office,
        year,
        total,
        previous_year,
        CASE WHEN base > 0 THEN (2000 * rise + sign(rise) * base) // (2 * base) * 0.1 END
            ::DECIMAL(28, 1) AS yoy_pct
    FROM (
        SELECT
            *,
            lag(year) OVER by_year AS previous_year,
            (lag(total) OVER by_year * 100)::HUGEINT AS base,
            ((total - lag(total) OVER by_year) * 100)::HUGEINT AS rise
        FROM (SELECT office, year, sum(total)::DECIMAL(28, 2) AS total FROM cells GROUP BY ALL)
        WINDOW by_year AS (PARTITION BY office ORDER BY year)
    )
),
office_vendors AS (
    SELECT
        office,
        row_number() OVER (PARTITION BY office ORDER BY sum(amount) DESC, vendor_name)::INTEGER
            AS position,
        vendor_name AS name,
        sum(amount)::DECIMAL(28, 2) AS total,
        count(*) AS transactions
    FROM member_payments
    WHERE vendor_name <> ''
    GROUP BY office, vendor_name
),
named_payments AS (
    SELECT
        *,
        translate(vendor_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS folded,
        trim(regexp_replace(folded, '[ ,.]+', ' ', 'g'), ' ') AS name_key
    FROM payments
    WHERE vendor_name <> ''
),
purchases AS (
    SELECT * FROM named_payments WHERE category <> 'PERSONNEL COMPENSATION'
),
payroll AS (
    SELECT
        name_key AS person, organization AS office, quarter, filed_year AS year, description, amount
    FROM named_payments
    WHERE category = 'PERSONNEL COMPENSATION' AND in_calendar AND office <> '' AND person <> ''
),
vouchered AS (
    SELECT * FROM payments WHERE amount > 0 AND vendor_name <> '' AND document <> ''
)
