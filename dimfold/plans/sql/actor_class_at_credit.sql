SELECT actorid, filmid, year, v.quality_class, v.is_active FROM (
    SELECT c.rid, c.actorid, c.filmid, c.year,
           arg_max({'quality_class': s.quality_class, 'is_active': s.is_active}, s.start_year) AS v
    FROM (SELECT *, row_number() OVER () AS rid FROM actor_films WHERE actorid IS NOT NULL) c
    LEFT JOIN actors_scd s ON s.actorid = c.actorid AND s.start_year <= c.year AND c.year <= s.end_year
    GROUP BY c.rid, c.actorid, c.filmid, c.year
)
