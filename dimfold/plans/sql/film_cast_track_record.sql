WITH films AS (
    SELECT filmid, min(year) AS year,
           arg_max(rating, (loaded_at, rating)) FILTER (WHERE rating IS NOT NULL) AS rating
    FROM actor_films GROUP BY filmid
),
members AS (SELECT DISTINCT filmid, actorid FROM actor_films WHERE actorid IS NOT NULL),
past AS (
    SELECT actorid, year, count(*) AS n, count(rating) AS rated, sum(CAST(round(rating::DOUBLE, 4) AS DECIMAL(20, 4))) AS total
    FROM actor_films WHERE year >= 1970 GROUP BY actorid, year
),
records AS (
    SELECT m.filmid, m.actorid, coalesce(sum(p.n), 0) AS n, coalesce(sum(p.rated), 0) AS rated, sum(p.total) AS total
    FROM members m JOIN films f USING (filmid) LEFT JOIN past p ON p.actorid = m.actorid AND p.year < f.year
    GROUP BY m.filmid, m.actorid
)
SELECT f.filmid, any_value(f.year) AS year, any_value(f.rating) AS rating, count(r.actorid) AS n_cast,
       count(*) FILTER (r.n = 0) AS n_newcomers, count(*) FILTER (r.rated > 0 AND r.total > 8 * r.rated) AS n_stars,
       avg(CASE WHEN r.rated > 0 THEN r.total::DOUBLE / r.rated END) AS mean_record,
       max(CASE WHEN r.rated > 0 THEN r.total::DOUBLE / r.rated END) AS best_record
FROM films f LEFT JOIN records r USING (filmid) GROUP BY f.filmid
