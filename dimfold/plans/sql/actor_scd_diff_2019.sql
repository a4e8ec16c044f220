--@include actor_snapshots
WITH s AS (SELECT * FROM actor_snap WHERE current_year = 2019),
o AS (SELECT * FROM actors_scd WHERE current_year = 2018 AND end_year = 2018)
SELECT s.actorid, s.quality_class, s.is_active, o.start_year AS open_start_year,
       CASE WHEN o.actorid IS NULL THEN 'new'
            WHEN s.quality_class IS NOT DISTINCT FROM o.quality_class AND s.is_active IS NOT DISTINCT FROM o.is_active THEN 'unchanged'
            ELSE 'changed' END AS change
FROM s LEFT JOIN o ON o.actorid = s.actorid
