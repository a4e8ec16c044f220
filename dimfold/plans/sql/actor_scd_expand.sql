SELECT s.actorid, CAST(y.year AS INTEGER) AS year, s.start_year, s.quality_class, s.is_active
FROM actors_scd s, range(s.start_year, s.end_year + 1) AS y(year)
WHERE s.start_year <= s.end_year
