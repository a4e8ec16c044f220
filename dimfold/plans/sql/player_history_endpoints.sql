SELECT player_name, current_season, season_stats[1].pts AS first_season_pts,
       season_stats[len(season_stats)].pts AS last_season_pts,
       CAST(CASE WHEN season_stats[1].pts = 0 THEN 0
                 ELSE season_stats[len(season_stats)].pts::DOUBLE / season_stats[1].pts::DOUBLE END AS FLOAT) AS diff
FROM players
