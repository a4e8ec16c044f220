--@include clean_facts replay snapshots
SELECT player_name, current_season, list_max([x.season FOR x IN season_stats]) AS last_played,
       CAST(current_season - list_max([x.season FOR x IN season_stats]) AS INTEGER) AS years_since_last_season
FROM snapshots
