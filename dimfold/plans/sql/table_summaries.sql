SELECT 'player_seasons' AS table_name, count(*) AS n_rows, CAST(min(season) AS INTEGER) AS min_period, CAST(max(season) AS INTEGER) AS max_period FROM player_seasons
UNION ALL SELECT 'players', count(*), min(current_season), max(current_season) FROM players
UNION ALL SELECT 'actor_films', count(*), min(year), max(year) FROM actor_films
UNION ALL SELECT 'actors_scd', count(*), min(current_year), max(current_year) FROM actors_scd
