--@include clean_facts replay snapshots player_versions
SELECT f.player_name, f.season, v.scoring_class, v.is_active, v.start_season
FROM clean_facts f LEFT JOIN player_versions v
  ON v.player_name = f.player_name AND v.start_season <= f.season AND f.season <= v.end_season
