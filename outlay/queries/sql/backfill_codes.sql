WITH offices AS (
    SELECT organization, list(DISTINCT organization_code) AS codes
    FROM ledger
    WHERE organization <> '' AND organization_code <> ''
    GROUP BY organization
),
vendors AS (
    SELECT vendor_name, list(DISTINCT vendor_id) AS ids
    FROM ledger
    WHERE vendor_name <> '' AND vendor_id <> ''
    GROUP BY vendor_name
)
SELECT
    id,
    coalesce(nullif(ledger.organization_code, ''), if(len(codes) = 1, codes[1], ''))
        AS organization_code,
    CASE
        WHEN ledger.organization_code <> '' THEN 'given'
        WHEN len(codes) = 1 THEN 'filled'
        WHEN len(codes) > 1 THEN 'ambiguous'
        ELSE 'unknown'
    END AS organization_status,
    coalesce(nullif(ledger.vendor_id, ''), if(len(ids) = 1, ids[1], '')) AS vendor_id,
    CASE
        WHEN ledger.vendor_id <> '' THEN 'given'
        WHEN len(ids) = 1 THEN 'filled'
        WHEN len(ids) > 1 THEN 'ambiguous'
        ELSE 'unknown'
    END AS vendor_status
FROM ledger LEFT JOIN offices USING (organization) LEFT JOIN vendors USING (vendor_name)
