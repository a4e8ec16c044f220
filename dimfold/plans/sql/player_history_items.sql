SELECT player_name, current_season, s.season, s.gp, s.pts, s.reb, s.ast
FROM (SELECT player_name, current_season, unnest(season_stats) AS s FROM players)
