SELECT
    (3 - grouping(year) - grouping(program) - grouping(category))::INTEGER AS level,
    year,
    program,
    category,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    count(DISTINCT nullif(vendor_name, '')) AS vendors
FROM reported
GROUP BY ROLLUP (year, program, category)
HAVING count(*) > 0
