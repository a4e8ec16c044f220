SELECT actorid, 2010 AS year, actor, quality_class, is_active, start_year
FROM actors_scd WHERE 2010 BETWEEN start_year AND end_year
QUALIFY row_number() OVER (PARTITION BY actorid ORDER BY start_year DESC) = 1
