WITH printed_totals AS (
    SELECT
        record_type,
        quarter,
        organization,
        fiscal_year,
        program,
        if(record_type = 'SUBTOTAL', ledger.category, '') AS category,
        sum(amount)::DECIMAL(28, 2) AS printed
    FROM ledger
    WHERE record_type IN ('SUBTOTAL', 'GRAND TOTAL')
    GROUP BY ALL
),
checked AS (
    SELECT t.*, coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS computed, count(p.id) AS detail_rows
    FROM printed_totals t LEFT JOIN payments p
        ON t.quarter = p.quarter AND t.organization = p.organization
        AND t.fiscal_year = p.fiscal_year AND t.program = p.program
        AND (t.record_type = 'GRAND TOTAL' OR t.category = p.category)
    GROUP BY ALL
)
SELECT
    *,
    (printed - computed)::DECIMAL(28, 2) AS difference,
    CASE WHEN detail_rows = 0 THEN 'no_detail' WHEN difference = 0 THEN 'ok' ELSE 'mismatch' END
        AS status
FROM checked
