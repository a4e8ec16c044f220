--@include actor_snapshots
WITH stored AS (
    SELECT actorid, unnest(generate_series(start_year, least(end_year, 2018))) AS y, quality_class, is_active, start_year
    FROM actors_scd
),
held AS (
    SELECT *, true AS present FROM stored
    QUALIFY row_number() OVER (PARTITION BY actorid, y ORDER BY start_year DESC) = 1
),
rebuilt AS (
    SELECT actorid, current_year AS y, quality_class, is_active, true AS present FROM actor_snap WHERE current_year <= 2018
),
apart AS (
    SELECT actorid, y, h.present AS s, h.quality_class AS sc, h.is_active AS sa, r.present AS r, r.quality_class AS rc, r.is_active AS ra
    FROM held h FULL JOIN rebuilt r USING (actorid, y)
    WHERE h.present IS DISTINCT FROM r.present OR h.quality_class IS DISTINCT FROM r.quality_class
       OR h.is_active IS DISTINCT FROM r.is_active
),
numbered AS (
    SELECT *, y - row_number() OVER (PARTITION BY actorid, s, sc, sa, r, rc, ra ORDER BY y) AS island FROM apart
)
SELECT actorid, CAST(min(y) AS INTEGER) AS from_year, CAST(max(y) AS INTEGER) AS to_year, sc AS stored_class,
       sa AS stored_is_active, rc AS rebuilt_class, ra AS rebuilt_is_active
FROM numbered GROUP BY actorid, s, sc, sa, r, rc, ra, island
