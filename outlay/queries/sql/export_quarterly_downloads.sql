SELECT
    quarter,
    unnest(['csv', 'json']) AS file_format,
    count(*) AS records,
    sum(amount)::DECIMAL(28, 2) AS total,
    sum(length(description))::BIGINT AS description_chars
FROM payments
WHERE in_calendar
GROUP BY quarter
