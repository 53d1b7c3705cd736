SELECT *
FROM office_vendors
WHERE position <= 15
