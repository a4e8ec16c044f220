SELECT *, CASE WHEN actorid IS NULL THEN 'no_id' WHEN year < 1970 OR year > 2022 THEN 'out_of_span' ELSE 'kept' END AS status
FROM actor_films
