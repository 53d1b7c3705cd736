WITH posts AS (
    SELECT
        person,
        office,
        quarter,
        year * 4 + try_cast(quarter[6] AS INTEGER) AS number,
        sum(amount)::DECIMAL(28, 2) AS pay
    FROM payroll
    GROUP BY ALL
)
SELECT
    arrival.person,
    arrival.quarter,
    departure.office AS from_office,
    arrival.office AS to_office,
    departure.pay AS pay_before,
    arrival.pay AS pay_after
FROM posts departure
JOIN posts arrival ON arrival.person = departure.person AND arrival.number = departure.number + 1
ANTI JOIN posts stayed
    ON stayed.person = departure.person AND stayed.office = departure.office
    AND stayed.number = departure.number + 1
ANTI JOIN posts was_there
    ON was_there.person = arrival.person AND was_there.office = arrival.office
    AND was_there.number = arrival.number - 1
