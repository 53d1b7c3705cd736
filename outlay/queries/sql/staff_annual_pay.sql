WITH years AS (
    SELECT
        person,
        year,
        sum(amount)::DECIMAL(28, 2) AS pay,
        count(DISTINCT office) AS offices,
        count(DISTINCT quarter) AS quarters
    FROM payroll
    GROUP BY ALL
),
main AS (
    SELECT person, year, office AS main_office, description AS main_title
    FROM payroll
    GROUP BY person, year, office, description
    QUALIFY row_number() OVER (
        PARTITION BY person, year ORDER BY sum(amount) DESC, office, description
    ) = 1
)
SELECT *
FROM years
JOIN main USING (person, year)
LEFT JOIN (SELECT person, year + 1 AS year, pay AS previous_pay FROM years) USING (person, year)
