SELECT filmid, min(year) AS year, count(DISTINCT actorid) AS n_actors, count(*) AS n_rows, max(votes) AS max_votes
FROM actor_films GROUP BY filmid
