--@include clean_facts
SELECT player_name, height, college, country, draft_year, draft_round, draft_number, season, gp, pts, reb, ast, loaded_at
FROM clean_facts
WHERE season = coalesce((SELECT max(current_season) + 1 FROM players), (SELECT min(season) FROM player_seasons))
