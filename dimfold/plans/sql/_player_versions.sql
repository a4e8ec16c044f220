pv_flags AS (
    SELECT player_name, current_season, scoring_class, is_active,
        CASE WHEN lag(current_season) OVER w IS NULL THEN 0
             WHEN scoring_class IS DISTINCT FROM lag(scoring_class) OVER w
               OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1
             ELSE 0 END AS change_indicator
    FROM snapshots WHERE current_season <= 2021
    WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
),
pv_streaks AS (
    SELECT *, sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season) AS streak
    FROM pv_flags
),
player_versions AS (
    SELECT player_name, arg_min(scoring_class, current_season) AS scoring_class,
           arg_min(is_active, current_season) AS is_active,
           CAST(min(current_season) AS INTEGER) AS start_season, CAST(max(current_season) AS INTEGER) AS end_season,
           2021 AS current_season
    FROM pv_streaks GROUP BY player_name, streak
)
