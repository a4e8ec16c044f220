--@include clean_facts replay snapshots player_versions
SELECT player_name, current_season, change_indicator, CAST(streak AS BIGINT) AS streak_identifier FROM pv_streaks
