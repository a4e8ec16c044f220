WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_name, season
        ORDER BY loaded_at DESC, pts DESC NULLS LAST, height ASC NULLS FIRST, college ASC NULLS FIRST,
                 country ASC NULLS FIRST, draft_year ASC NULLS FIRST, draft_round ASC NULLS FIRST,
                 draft_number ASC NULLS FIRST, gp ASC NULLS FIRST, reb ASC NULLS FIRST, ast ASC NULLS FIRST
    ) AS rn FROM player_seasons
),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.player_name, r.height, r.college, r.country, r.draft_year, r.draft_round, r.draft_number, r.season,
       r.gp, r.pts, r.reb, r.ast, r.loaded_at,
       CASE WHEN r.player_name IS NULL OR r.season IS NULL THEN 'invalid'
            WHEN r.rn = 1 THEN 'kept'
            WHEN (r.height, r.college, r.country, r.draft_year, r.draft_round, r.draft_number, r.gp, r.pts, r.reb, r.ast, r.loaded_at)
                 IS NOT DISTINCT FROM
                 (w.height, w.college, w.country, w.draft_year, w.draft_round, w.draft_number, w.gp, w.pts, w.reb, w.ast, w.loaded_at)
                 THEN 'duplicate'
            ELSE 'superseded' END AS status
FROM ranked r LEFT JOIN winners w ON w.player_name IS NOT DISTINCT FROM r.player_name AND w.season IS NOT DISTINCT FROM r.season
