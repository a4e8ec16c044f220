SELECT player_name, s.season, s.gp, s.pts, s.reb, s.ast FROM (
    SELECT player_name, unnest(season_stats) AS s FROM (
        SELECT player_name, arg_max(season_stats, current_season) AS season_stats FROM players GROUP BY player_name
    )
)
