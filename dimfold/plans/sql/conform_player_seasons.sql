SELECT player_name, height, college, country, draft_year, draft_round, draft_number, season, gp, pts, reb, ast, loaded_at
FROM player_seasons
