--@include actor_snapshots
SELECT actorid, current_year AS year, avg_rating, quality_class FROM actor_snap
