SELECT
    office,
    year,
    category,
    cells.total,
    average,
    (cells.total - average)::DECIMAL(28, 2) AS difference,
    cells.total::DOUBLE / nullif(average, 0)::DOUBLE AS ratio
FROM cells JOIN peer_averages USING (year, category)
