av_flags AS (
    SELECT actor, actorid, current_year, quality_class, is_active,
        CASE WHEN lag(current_year) OVER w IS NULL THEN 0
             WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
               OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1
             ELSE 0 END AS change_indicator
    FROM actor_snap WHERE current_year <= 2018
    WINDOW w AS (PARTITION BY actorid ORDER BY current_year)
),
av_streaks AS (
    SELECT *, sum(change_indicator) OVER (PARTITION BY actorid ORDER BY current_year) AS streak FROM av_flags
),
actor_versions AS (
    SELECT arg_min(actor, current_year) AS actor, actorid, arg_min(quality_class, current_year) AS quality_class,
           arg_min(is_active, current_year) AS is_active,
           CAST(min(current_year) AS INTEGER) AS start_year, CAST(max(current_year) AS INTEGER) AS end_year,
           2018 AS current_year
    FROM av_streaks GROUP BY actorid, streak
)
