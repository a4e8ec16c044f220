SELECT player_name, height, college, country, draft_year, draft_round, draft_number, season_stats, scoring_class,
       years_since_last_season,
       CASE WHEN years_since_last_season = 0 THEN true WHEN years_since_last_season IS NOT NULL THEN false
            ELSE is_active END AS is_active,
       current_season
FROM players
