--@include clean_facts replay snapshots
SELECT f.player_name, f.season, f.pts, b.scoring_class AS entering_class, n.scoring_class
FROM clean_facts f
LEFT JOIN snapshots b ON b.player_name = f.player_name AND b.current_season = f.season - 1
LEFT JOIN snapshots n ON n.player_name = f.player_name AND n.current_season = f.season
WHERE f.season > (SELECT max(current_season) FROM players)
