WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY organization) AS size
    FROM (SELECT DISTINCT organization, vendor_name FROM purchases WHERE organization <> '')
    QUALIFY size >= 20
)
SELECT
    a.organization AS office_a,
    b.organization AS office_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b ON a.vendor_name = b.vendor_name AND a.organization < b.organization
GROUP BY a.organization, b.organization, a.size, b.size
HAVING 5 * shared >= a.size + b.size - shared
