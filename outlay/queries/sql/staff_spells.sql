SELECT
    person,
    office,
    min(quarter) AS first_quarter,
    max(quarter) AS last_quarter,
    count(DISTINCT quarter) AS quarters,
    sum(amount)::DECIMAL(28, 2) AS pay,
    max(quarter) = (SELECT max(quarter) FROM payroll) AS ongoing
FROM (
    SELECT
        *,
        dense_rank() OVER (ORDER BY quarter)
            - dense_rank() OVER (PARTITION BY person, office ORDER BY quarter) AS missed
    FROM payroll
)
GROUP BY person, office, missed
