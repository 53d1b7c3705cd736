WITH quartiles AS (
    SELECT
        year,
        category,
        totals[ceil(len(totals) / 4)::INTEGER] AS q1,
        totals[ceil(len(totals) / 2)::INTEGER] AS median,
        totals[ceil(len(totals) * 3 / 4)::INTEGER] AS q3
    FROM (SELECT year, category, list(total ORDER BY total) AS totals FROM cells GROUP BY ALL)
)
SELECT
    office,
    year,
    category,
    total,
    rank() OVER (PARTITION BY year, category ORDER BY total DESC) AS peer_rank,
    q1,
    median,
    q3,
    total > q3 + 1.5 * (q3 - q1) AS is_high
FROM cells JOIN quartiles USING (year, category)
