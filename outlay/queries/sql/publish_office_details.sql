SELECT
    office,
    total_spending,
    cells,
    yearly_totals,
    coalesce(changes, []) AS yoy_changes,
    coalesce(vendors, []) AS top_vendors
FROM (
    SELECT
        office,
        sum(total)::DECIMAL(28, 2) AS total_spending,
        list(struct_pack(year, category, total, transactions) ORDER BY year, category) AS cells
    FROM cells
    GROUP BY office
)
JOIN (
    SELECT
        office,
        list(struct_pack(year, total) ORDER BY year) AS yearly_totals,
        list(struct_pack(year := year, pct := yoy_pct) ORDER BY year) FILTER (yoy_pct IS NOT NULL)
            AS changes
    FROM office_years
    GROUP BY office
) USING (office)
LEFT JOIN (
    SELECT office, list(struct_pack(name, total, transactions) ORDER BY position) AS vendors
    FROM office_vendors
    WHERE position <= 15
    GROUP BY office
) USING (office)
ORDER BY total_spending DESC, office
LIMIT 500
