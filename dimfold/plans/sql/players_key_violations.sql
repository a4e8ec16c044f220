SELECT player_name, current_season, count(*) AS n_rows FROM players
GROUP BY player_name, current_season HAVING count(*) > 1 OR player_name IS NULL OR current_season IS NULL
