WITH names AS (
    SELECT organization_code, quarter, organization
    FROM ledger
    WHERE organization_code <> '' AND organization <> ''
        AND regexp_full_match(quarter, '[0-9]{4}Q[1-4]')
    GROUP BY organization_code, quarter, organization
    QUALIFY row_number() OVER (
        PARTITION BY organization_code, quarter ORDER BY count(*) DESC, organization
    ) = 1
),
changes AS (
    SELECT *
    FROM names
    QUALIFY organization
        IS DISTINCT FROM lag(organization) OVER (PARTITION BY organization_code ORDER BY quarter)
)
SELECT
    organization_code,
    row_number() OVER in_order::INTEGER AS version,
    organization,
    quarter AS valid_from,
    lead(quarter) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY organization_code ORDER BY quarter)
