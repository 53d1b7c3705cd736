WITH shares AS (
    SELECT
        *,
        sum(paid) OVER market AS everything,
        sum(paid) OVER (market ORDER BY paid DESC, vendor_name) - paid AS ahead
    FROM (
        SELECT year, category, vendor_name, sum(amount) AS paid
        FROM reported
        WHERE category <> '' AND vendor_name <> ''
        GROUP BY ALL
    )
    WHERE paid > 0
    WINDOW market AS (PARTITION BY year, category)
)
SELECT
    year,
    category,
    count(*) AS vendors,
    sum(paid)::DECIMAL(28, 2) AS total,
    arg_min(vendor_name, ahead) AS top_vendor,
    max(paid::DOUBLE / everything) AS top_share,
    sum(pow(paid::DOUBLE / everything, 2)) AS hhi,
    count(*) FILTER (5 * ahead < 4 * everything) AS vendors_for_80
FROM shares
GROUP BY ALL
