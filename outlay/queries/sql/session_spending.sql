SELECT *, sum(total) OVER (PARTITION BY organization, term)::DECIMAL(28, 2) AS term_total
FROM (
    SELECT
        organization,
        floor((filed_year - 1787) / 2)::INTEGER AS term,
        if(filed_year % 2 = 1, 1, 2) AS session,
        sum(amount)::DECIMAL(28, 2) AS total,
        count(*) AS transactions,
        count(DISTINCT quarter) AS quarters
    FROM payments
    WHERE organization <> '' AND in_calendar
    GROUP BY ALL
)
