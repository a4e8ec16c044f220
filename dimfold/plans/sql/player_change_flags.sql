--@include clean_facts replay snapshots
SELECT player_name, current_season, scoring_class, is_active,
       lag(scoring_class) OVER w AS previous_scoring_class, lag(is_active) OVER w AS previous_is_active,
       CASE WHEN lag(current_season) OVER w IS NULL THEN 0
            WHEN scoring_class IS DISTINCT FROM lag(scoring_class) OVER w OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1
            ELSE 0 END AS change_indicator
FROM snapshots WHERE current_season <= 2021
WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
