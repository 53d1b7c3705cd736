SELECT
    year,
    vendor_name AS name,
    count(*) AS estimate,
    sum(count(*)) OVER (PARTITION BY year)::BIGINT AS year_rows
FROM reported
WHERE vendor_name <> ''
GROUP BY year, vendor_name
QUALIFY 200 * estimate >= year_rows
