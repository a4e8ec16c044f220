--@include actor_snapshots
SELECT actorid, quality_class, is_active, CAST(avg_rating AS FLOAT) AS avg_rating, n_films FROM actor_snap
WHERE current_year = 2022
