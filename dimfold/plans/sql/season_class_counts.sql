--@include clean_facts replay snapshots
SELECT current_season, scoring_class, is_active, count(*) AS n_players FROM snapshots
GROUP BY current_season, scoring_class, is_active
