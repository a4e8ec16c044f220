SELECT player_name, season, count(*) AS n_rows FROM player_seasons
GROUP BY player_name, season HAVING count(*) > 1 OR player_name IS NULL OR season IS NULL
