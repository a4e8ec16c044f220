SELECT *, CASE WHEN end_year = 2018 THEN 'open' WHEN end_year < 2018 THEN 'historical' ELSE 'invalid' END AS state
FROM actors_scd WHERE current_year = 2018
