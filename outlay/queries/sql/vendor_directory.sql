WITH main AS (
    SELECT vendor_name, category AS main_category
    FROM named_payments
    WHERE category <> ''
    GROUP BY vendor_name, category
    QUALIFY row_number() OVER (PARTITION BY vendor_name ORDER BY sum(amount) DESC, category) = 1
)
SELECT
    vendor_name AS name,
    sum(amount)::DECIMAL(28, 2) AS total,
    count(*) AS transactions,
    count(DISTINCT nullif(organization, '')) AS offices,
    main_category,
    min(paid_on) AS first_date,
    max(paid_on) AS last_date
FROM named_payments LEFT JOIN main USING (vendor_name)
GROUP BY ALL
