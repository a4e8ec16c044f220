SELECT * FROM actors_scd
WHERE current_year = (SELECT max(current_year) FROM actors_scd) AND end_year = (SELECT max(current_year) FROM actors_scd)
