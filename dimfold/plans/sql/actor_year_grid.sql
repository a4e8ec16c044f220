SELECT actorid, CAST(unnest(generate_series(greatest(min(year), 1970), 2022)) AS INTEGER) AS year
FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid HAVING min(year) <= 2022
