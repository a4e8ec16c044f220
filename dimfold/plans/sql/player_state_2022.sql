--@include clean_facts replay snapshots
SELECT player_name, current_season, scoring_class, is_active FROM snapshots WHERE current_season = 2022
