SELECT 'id_many_names' AS kind, actorid AS value, count(DISTINCT actor) AS n_distinct
FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid HAVING count(DISTINCT actor) > 1
UNION ALL
SELECT 'name_many_ids', actor, count(DISTINCT actorid)
FROM actor_films WHERE actorid IS NOT NULL AND actor IS NOT NULL GROUP BY actor HAVING count(DISTINCT actorid) > 1
