SELECT actorid, year, count(*) AS n_credits, count(DISTINCT filmid) AS n_films, avg(rating) AS mean_rating
FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid, year
