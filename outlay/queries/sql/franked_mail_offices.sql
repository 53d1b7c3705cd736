SELECT
    row_number() OVER (ORDER BY sum(spent) DESC, office)::INTEGER AS position,
    office,
    sum(spent)::DECIMAL(28, 2) AS total,
    list(struct_pack(year := year, total := spent) ORDER BY year) AS by_year
FROM (
    SELECT office, year, sum(total)::DECIMAL(28, 2) AS spent
    FROM cells
    WHERE category ILIKE '%FRANKED%'
    GROUP BY ALL
)
GROUP BY office
QUALIFY position <= 200
