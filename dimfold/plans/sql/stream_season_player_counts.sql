WITH firsts AS (SELECT season, min(loaded_at) AS first_at FROM player_seasons GROUP BY season),
flagged AS (
    SELECT p.*, EXISTS (SELECT 1 FROM firsts f WHERE f.season >= p.season + 2 AND f.first_at < p.loaded_at) AS is_late
    FROM player_seasons p
)
SELECT season, count(DISTINCT player_name) FILTER (WHERE NOT is_late) AS n_players,
       count(*) FILTER (WHERE is_late) AS n_late
FROM flagged GROUP BY season
