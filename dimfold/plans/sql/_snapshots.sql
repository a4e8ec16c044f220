snapshots AS (
    SELECT player_name, height, college, country, draft_year, draft_round, draft_number, season_stats,
           scoring_class, years_since_last_season, is_active, current_season
    FROM players
    UNION ALL
    SELECT * FROM replay
)
