SELECT office, year, total, previous_year, yoy_pct
FROM office_years
