WITH firsts AS (SELECT year, min(loaded_at) AS first_at FROM actor_films GROUP BY year),
flagged AS (
    SELECT a.*, EXISTS (SELECT 1 FROM firsts f WHERE f.year >= a.year + 2 AND f.first_at < a.loaded_at) AS is_late
    FROM actor_films a
)
SELECT year, count(*) FILTER (WHERE NOT is_late) AS n_credits,
       count(DISTINCT filmid) FILTER (WHERE NOT is_late) AS n_films,
       count(*) FILTER (WHERE is_late) AS n_late
FROM flagged GROUP BY year
