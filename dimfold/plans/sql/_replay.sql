bounds AS (
    SELECT (SELECT max(current_season) FROM players) AS l, (SELECT max(season) FROM player_seasons) AS t
),
start_rows AS (
    SELECT p.* FROM players p, bounds b WHERE p.current_season = b.l
),
new_facts AS (
    SELECT f.* FROM clean_facts f, bounds b WHERE f.season > b.l AND f.season <= b.t
),
entities AS (
    SELECT player_name, min(first) AS first FROM (
        SELECT s.player_name, b.l + 1 AS first FROM start_rows s, bounds b
        UNION ALL
        SELECT player_name, season FROM new_facts
    ) GROUP BY player_name
),
grid AS (
    SELECT e.player_name, unnest(generate_series(e.first, b.t)) AS current_season
    FROM entities e, bounds b
),
folded AS (
    SELECT g.player_name, g.current_season,
        arg_max(f.height, f.season) FILTER (WHERE f.height IS NOT NULL) AS f_height,
        arg_max(f.college, f.season) FILTER (WHERE f.college IS NOT NULL) AS f_college,
        arg_max(f.country, f.season) FILTER (WHERE f.country IS NOT NULL) AS f_country,
        arg_max(f.draft_year, f.season) FILTER (WHERE f.draft_year IS NOT NULL) AS f_draft_year,
        arg_max(f.draft_round, f.season) FILTER (WHERE f.draft_round IS NOT NULL) AS f_draft_round,
        arg_max(f.draft_number, f.season) FILTER (WHERE f.draft_number IS NOT NULL) AS f_draft_number,
        list({'season': f.season, 'gp': f.gp, 'pts': f.pts, 'reb': f.reb, 'ast': f.ast} ORDER BY f.season)
            FILTER (WHERE f.season IS NOT NULL) AS items,
        max(f.season) AS last_played
    FROM grid g
    LEFT JOIN new_facts f ON f.player_name = g.player_name AND f.season <= g.current_season
    GROUP BY g.player_name, g.current_season
),
replay AS (
    SELECT
        fo.player_name,
        coalesce(fo.f_height, s.height) AS height,
        coalesce(fo.f_college, s.college) AS college,
        coalesce(fo.f_country, s.country) AS country,
        coalesce(fo.f_draft_year, s.draft_year) AS draft_year,
        coalesce(fo.f_draft_round, s.draft_round) AS draft_round,
        coalesce(fo.f_draft_number, s.draft_number) AS draft_number,
        list_concat(
            coalesce(s.season_stats, []::STRUCT(season INTEGER, gp INTEGER, pts FLOAT, reb FLOAT, ast FLOAT)[]),
            coalesce(fo.items, []::STRUCT(season INTEGER, gp INTEGER, pts FLOAT, reb FLOAT, ast FLOAT)[])
        ) AS season_stats,
        CASE WHEN lf.player_name IS NOT NULL THEN
            CASE WHEN lf.pts > 20 THEN 'star' WHEN lf.pts > 15 THEN 'good' WHEN lf.pts > 10 THEN 'average' ELSE 'bad' END
        ELSE s.scoring_class END AS scoring_class,
        CAST(CASE WHEN fo.last_played IS NOT NULL THEN fo.current_season - fo.last_played
             ELSE s.years_since_last_season + (fo.current_season - b.l) END AS INTEGER) AS years_since_last_season,
        CASE WHEN fo.last_played IS NOT NULL THEN fo.current_season = fo.last_played
             ELSE s.years_since_last_season + (fo.current_season - b.l) = 0 END AS is_active,
        CAST(fo.current_season AS INTEGER) AS current_season
    FROM folded fo
    CROSS JOIN bounds b
    LEFT JOIN start_rows s ON s.player_name = fo.player_name
    LEFT JOIN new_facts lf ON lf.player_name = fo.player_name AND lf.season = fo.last_played
)
