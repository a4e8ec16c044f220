clean_facts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY player_name, season
            ORDER BY loaded_at DESC, pts DESC NULLS LAST, height ASC NULLS FIRST, college ASC NULLS FIRST,
                     country ASC NULLS FIRST, draft_year ASC NULLS FIRST, draft_round ASC NULLS FIRST,
                     draft_number ASC NULLS FIRST, gp ASC NULLS FIRST, reb ASC NULLS FIRST, ast ASC NULLS FIRST
        ) AS rn
        FROM player_seasons
        WHERE player_name IS NOT NULL AND season IS NOT NULL
    ) WHERE rn = 1
)
