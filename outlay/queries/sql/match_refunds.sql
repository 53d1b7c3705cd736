WITH dated AS (
    SELECT * FROM named_payments WHERE organization <> '' AND paid_on IS NOT NULL
)
SELECT
    refund.id AS refund_id,
    refund.organization,
    refund.vendor_name,
    refund.amount,
    refund.paid_on AS refund_date,
    charge.id AS charge_id,
    (refund.paid_on - charge.paid_on)::INTEGER AS days_between
FROM dated refund LEFT JOIN dated charge
    ON charge.organization = refund.organization AND charge.vendor_name = refund.vendor_name
    AND charge.amount = -refund.amount AND charge.paid_on <= refund.paid_on
WHERE refund.amount < 0
QUALIFY row_number() OVER (PARTITION BY refund.id ORDER BY charge.paid_on DESC, charge.id DESC) = 1
