--@include actor_snapshots
-- The stored dimension is stamped 2018, so every year from 2019 applies.
WITH o_2019 AS (SELECT * FROM actors_scd WHERE current_year = 2018 AND end_year = 2018),
s_2019 AS (SELECT actor, actorid, quality_class, is_active FROM actor_snap WHERE current_year = 2019),
ext_2019 AS (
    SELECT o.actorid, o.start_year FROM s_2019 s JOIN o_2019 o ON o.actorid = s.actorid
    WHERE s.quality_class IS NOT DISTINCT FROM o.quality_class AND s.is_active IS NOT DISTINCT FROM o.is_active
),
ins_2019 AS (SELECT s.* FROM s_2019 s WHERE NOT EXISTS (SELECT 1 FROM ext_2019 e WHERE e.actorid = s.actorid)),
d_2019 AS (
    SELECT d.actor, d.actorid, d.quality_class, d.is_active, d.start_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2019 ELSE d.end_year END AS end_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2019 ELSE d.current_year END AS current_year
    FROM actors_scd d
    LEFT JOIN ext_2019 e ON e.actorid = d.actorid AND e.start_year = d.start_year
    LEFT JOIN ins_2019 i ON i.actorid = d.actorid AND d.start_year = 2019
    UNION ALL
    SELECT i.actor, i.actorid, i.quality_class, i.is_active, 2019, 2019, 2019 FROM ins_2019 i
    WHERE NOT EXISTS (SELECT 1 FROM actors_scd d WHERE d.actorid = i.actorid AND d.start_year = 2019)
),
o_2020 AS (SELECT * FROM d_2019 WHERE current_year = 2019 AND end_year = 2019),
s_2020 AS (SELECT actor, actorid, quality_class, is_active FROM actor_snap WHERE current_year = 2020),
ext_2020 AS (
    SELECT o.actorid, o.start_year FROM s_2020 s JOIN o_2020 o ON o.actorid = s.actorid
    WHERE s.quality_class IS NOT DISTINCT FROM o.quality_class AND s.is_active IS NOT DISTINCT FROM o.is_active
),
ins_2020 AS (SELECT s.* FROM s_2020 s WHERE NOT EXISTS (SELECT 1 FROM ext_2020 e WHERE e.actorid = s.actorid)),
d_2020 AS (
    SELECT d.actor, d.actorid, d.quality_class, d.is_active, d.start_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2020 ELSE d.end_year END AS end_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2020 ELSE d.current_year END AS current_year
    FROM d_2019 d
    LEFT JOIN ext_2020 e ON e.actorid = d.actorid AND e.start_year = d.start_year
    LEFT JOIN ins_2020 i ON i.actorid = d.actorid AND d.start_year = 2020
    UNION ALL
    SELECT i.actor, i.actorid, i.quality_class, i.is_active, 2020, 2020, 2020 FROM ins_2020 i
    WHERE NOT EXISTS (SELECT 1 FROM d_2019 d WHERE d.actorid = i.actorid AND d.start_year = 2020)
),
o_2021 AS (SELECT * FROM d_2020 WHERE current_year = 2020 AND end_year = 2020),
s_2021 AS (SELECT actor, actorid, quality_class, is_active FROM actor_snap WHERE current_year = 2021),
ext_2021 AS (
    SELECT o.actorid, o.start_year FROM s_2021 s JOIN o_2021 o ON o.actorid = s.actorid
    WHERE s.quality_class IS NOT DISTINCT FROM o.quality_class AND s.is_active IS NOT DISTINCT FROM o.is_active
),
ins_2021 AS (SELECT s.* FROM s_2021 s WHERE NOT EXISTS (SELECT 1 FROM ext_2021 e WHERE e.actorid = s.actorid)),
d_2021 AS (
    SELECT d.actor, d.actorid, d.quality_class, d.is_active, d.start_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2021 ELSE d.end_year END AS end_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2021 ELSE d.current_year END AS current_year
    FROM d_2020 d
    LEFT JOIN ext_2021 e ON e.actorid = d.actorid AND e.start_year = d.start_year
    LEFT JOIN ins_2021 i ON i.actorid = d.actorid AND d.start_year = 2021
    UNION ALL
    SELECT i.actor, i.actorid, i.quality_class, i.is_active, 2021, 2021, 2021 FROM ins_2021 i
    WHERE NOT EXISTS (SELECT 1 FROM d_2020 d WHERE d.actorid = i.actorid AND d.start_year = 2021)
),
o_2022 AS (SELECT * FROM d_2021 WHERE current_year = 2021 AND end_year = 2021),
s_2022 AS (SELECT actor, actorid, quality_class, is_active FROM actor_snap WHERE current_year = 2022),
ext_2022 AS (
    SELECT o.actorid, o.start_year FROM s_2022 s JOIN o_2022 o ON o.actorid = s.actorid
    WHERE s.quality_class IS NOT DISTINCT FROM o.quality_class AND s.is_active IS NOT DISTINCT FROM o.is_active
),
ins_2022 AS (SELECT s.* FROM s_2022 s WHERE NOT EXISTS (SELECT 1 FROM ext_2022 e WHERE e.actorid = s.actorid)),
d_2022 AS (
    SELECT d.actor, d.actorid, d.quality_class, d.is_active, d.start_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2022 ELSE d.end_year END AS end_year,
           CASE WHEN e.actorid IS NOT NULL OR i.actorid IS NOT NULL THEN 2022 ELSE d.current_year END AS current_year
    FROM d_2021 d
    LEFT JOIN ext_2022 e ON e.actorid = d.actorid AND e.start_year = d.start_year
    LEFT JOIN ins_2022 i ON i.actorid = d.actorid AND d.start_year = 2022
    UNION ALL
    SELECT i.actor, i.actorid, i.quality_class, i.is_active, 2022, 2022, 2022 FROM ins_2022 i
    WHERE NOT EXISTS (SELECT 1 FROM d_2021 d WHERE d.actorid = i.actorid AND d.start_year = 2022)
)
SELECT * FROM d_2022
