WITH months AS (
    SELECT
        *,
        unnest(generate_series(date_trunc('month', starts_on), ends_on, INTERVAL 1 MONTH))::DATE
            AS month
    FROM payments
    WHERE starts_on <= ends_on
),
costs AS (
    SELECT
        id,
        month,
        category,
        ends_on - starts_on + 1 AS days,
        (amount * 100)::HUGEINT * (least(last_day(month), ends_on) - starts_on + 1) AS cent_days,
        (2 * cent_days + sign(amount) * days) // (2 * days) AS to_date
    FROM months
)
SELECT month, category, (sum(share) * 0.01)::DECIMAL(28, 2) AS accrued, count(*) AS payments
FROM (
    SELECT *, to_date - lag(to_date, 1, 0) OVER (PARTITION BY id ORDER BY month) AS share FROM costs
)
GROUP BY ALL
