SELECT
    year,
    quarter,
    sum(amount)::DECIMAL(28, 2) AS posted,
    count(*) AS transactions,
    sum(sum(amount)) OVER (PARTITION BY year ORDER BY quarter)::DECIMAL(28, 2) AS total_to_date,
    filed_year - year AS years_late
FROM reported
WHERE in_calendar
GROUP BY year, quarter, filed_year
