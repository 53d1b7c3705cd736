WITH prices AS (
    SELECT quarter AS index_quarter, index_value, arg_max(index_value, quarter) OVER () AS base
    FROM price_index
    WHERE index_value > 0 AND regexp_full_match(quarter, '[0-9]{4}Q[1-4]')
),
spent AS (
    SELECT quarter, category, sum(amount)::DECIMAL(28, 2) AS total
    FROM payments
    WHERE in_calendar AND category <> ''
    GROUP BY ALL
)
SELECT spent.*, index_quarter, total::DOUBLE * base / index_value AS real_total
FROM spent ASOF LEFT JOIN prices ON quarter >= index_quarter
