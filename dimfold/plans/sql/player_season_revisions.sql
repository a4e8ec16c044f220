WITH delivered AS (
    SELECT * FROM player_seasons
    QUALIFY row_number() OVER (PARTITION BY player_name, season, loaded_at ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST,
                                                                                    reb DESC NULLS LAST, ast DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM delivered
    WINDOW w AS (PARTITION BY player_name, season ORDER BY loaded_at)
    QUALIFY lag(loaded_at) OVER w IS NULL OR lag(pts) OVER w IS DISTINCT FROM pts OR lag(gp) OVER w IS DISTINCT FROM gp
         OR lag(reb) OVER w IS DISTINCT FROM reb OR lag(ast) OVER w IS DISTINCT FROM ast
)
SELECT player_name, season, gp, pts, reb, ast, loaded_at AS known_from,
       lead(loaded_at) OVER (PARTITION BY player_name, season ORDER BY loaded_at) AS known_to
FROM starts
