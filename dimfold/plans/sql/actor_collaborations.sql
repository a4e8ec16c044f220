WITH films AS (SELECT filmid, min(year) AS year FROM actor_films GROUP BY filmid),
members AS (SELECT DISTINCT filmid, actorid FROM actor_films WHERE actorid IS NOT NULL)
SELECT a.actorid AS actorid_a, b.actorid AS actorid_b, count(*) AS n_films, min(f.year) AS first_year, max(f.year) AS last_year
FROM members a JOIN members b ON a.filmid = b.filmid AND a.actorid < b.actorid JOIN films f ON f.filmid = a.filmid
GROUP BY a.actorid, b.actorid
