WITH limits (section, most) AS (
    VALUES ('category', 20), ('organization', 50), ('vendor', 50), ('member', 100)
),
named AS (
    SELECT section, name, '' AS label, amount
    FROM payments UNPIVOT (
        name FOR section IN (
            fiscal_year AS label, program, category, organization, vendor_name AS vendor
        )
    )
    WHERE name <> ''
    UNION ALL
    SELECT 'member', organization, fiscal_year, amount
    FROM payments
    WHERE program ILIKE '%REPRESENTATIONAL%'
)
SELECT
    if(grouping(quarter) = 1, 'overall', 'quarter') AS section,
    coalesce(quarter, '') AS name,
    '' AS label,
    count(*) AS records,
    count(*) FILTER (record_type = 'DETAIL') AS detail_records,
    coalesce(sum(amount) FILTER (record_type = 'DETAIL'), 0)::DECIMAL(28, 2) AS total
FROM ledger
GROUP BY ROLLUP (quarter)
UNION ALL
SELECT section, name, label, NULL, count(*), sum(amount)::DECIMAL(28, 2)
FROM named LEFT JOIN limits USING (section)
GROUP BY section, name, label, most
QUALIFY most IS NULL
    OR row_number() OVER (PARTITION BY section ORDER BY sum(amount) DESC, name, label) <= most
