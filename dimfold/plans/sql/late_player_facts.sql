WITH firsts AS (SELECT season, min(loaded_at) AS first_at FROM player_seasons GROUP BY season),
opened AS (
    SELECT a.season, min(b.first_at) AS opened_at FROM firsts a JOIN firsts b ON b.season > a.season GROUP BY a.season
)
SELECT p.player_name, p.season, p.loaded_at, o.opened_at
FROM player_seasons p JOIN opened o ON o.season = p.season
WHERE p.loaded_at > o.opened_at
