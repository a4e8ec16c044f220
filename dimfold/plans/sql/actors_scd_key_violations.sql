SELECT actorid, start_year, count(*) AS n_rows FROM actors_scd
GROUP BY actorid, start_year HAVING count(*) > 1 OR actorid IS NULL OR start_year IS NULL
