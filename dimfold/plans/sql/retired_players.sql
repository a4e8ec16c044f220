--@include clean_facts replay snapshots
SELECT player_name, CAST(current_season - years_since_last_season AS INTEGER) AS last_played,
       years_since_last_season, scoring_class
FROM snapshots WHERE current_season = (SELECT max(current_season) FROM snapshots) AND years_since_last_season >= 3
