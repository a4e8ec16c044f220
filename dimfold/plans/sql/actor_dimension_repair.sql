WITH good AS (
    SELECT * REPLACE (lower(trim(quality_class, ' ')) AS quality_class) FROM actors_scd
    WHERE lower(trim(quality_class, ' ')) IN ('star', 'good', 'average', 'bad') AND start_year <= end_year
),
covered AS (SELECT *, unnest(generate_series(start_year, end_year)) AS y FROM good),
held AS (
    SELECT * FROM covered QUALIFY row_number() OVER (PARTITION BY actorid, y ORDER BY start_year DESC, end_year DESC) = 1
),
numbered AS (
    SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS island FROM held
)
SELECT arg_min(actor, y) AS actor, actorid, quality_class, is_active, CAST(min(y) AS INTEGER) AS start_year,
       CAST(max(y) AS INTEGER) AS end_year, arg_max(current_year, y) AS current_year
FROM numbered GROUP BY actorid, quality_class, is_active, island
