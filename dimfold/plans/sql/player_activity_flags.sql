--@include clean_facts replay snapshots
SELECT player_name, current_season, years_since_last_season = 0 AS is_active,
       CASE WHEN len(season_stats) = 0 THEN NULL ELSE season_stats[len(season_stats)].season = current_season END AS is_active_history,
       CASE WHEN lag(current_season) OVER w IS NULL THEN true
            ELSE coalesce(lag(years_since_last_season) OVER w = 0, false) END AS is_active_lagged
FROM snapshots WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
