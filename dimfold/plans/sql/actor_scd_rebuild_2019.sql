--@include actor_snapshots
WITH s AS (SELECT * FROM actor_snap WHERE current_year = 2019),
d AS (SELECT * FROM actors_scd WHERE current_year = 2018),
o AS (SELECT * FROM d WHERE end_year = 2018)
SELECT actor, actorid, quality_class, is_active, start_year, end_year FROM d WHERE end_year < 2018
UNION ALL
SELECT o.actor, o.actorid, o.quality_class, o.is_active, o.start_year,
       CASE WHEN s.actorid IS NOT NULL AND s.quality_class IS NOT DISTINCT FROM o.quality_class
                 AND s.is_active IS NOT DISTINCT FROM o.is_active THEN 2019 ELSE o.end_year END
FROM o LEFT JOIN s ON s.actorid = o.actorid
UNION ALL
SELECT s.actor, s.actorid, s.quality_class, s.is_active, 2019, 2019
FROM s LEFT JOIN o ON o.actorid = s.actorid
WHERE o.actorid IS NULL OR s.quality_class IS DISTINCT FROM o.quality_class OR s.is_active IS DISTINCT FROM o.is_active
