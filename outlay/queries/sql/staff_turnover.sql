WITH teams AS (
    SELECT office, year, list(DISTINCT person) AS staff FROM payroll GROUP BY ALL
)
SELECT
    teams.office,
    teams.year,
    len(teams.staff) AS headcount,
    if(earlier.year IS NULL, NULL, headcount - len(list_intersect(teams.staff, earlier.staff)))
        AS joiners,
    if(later.year IS NULL, NULL, headcount - len(list_intersect(teams.staff, later.staff)))
        AS leavers,
    leavers / headcount AS turnover
FROM teams
LEFT JOIN teams earlier ON earlier.office = teams.office AND earlier.year = teams.year - 1
LEFT JOIN teams later ON later.office = teams.office AND later.year = teams.year + 1
