--@include clean_facts replay snapshots player_versions
WITH ordered AS (
    SELECT *, lag(end_season) OVER w AS prev_end, lag(scoring_class) OVER w AS prev_class,
           lag(is_active) OVER w AS prev_active
    FROM player_versions WINDOW w AS (PARTITION BY player_name ORDER BY start_season, end_season)
)
SELECT player_name, start_season, 'inverted' AS problem FROM ordered WHERE start_season > end_season
UNION ALL SELECT player_name, start_season, 'overlap' FROM ordered WHERE prev_end IS NOT NULL AND start_season <= prev_end
UNION ALL SELECT player_name, start_season, 'gap' FROM ordered WHERE prev_end IS NOT NULL AND start_season > prev_end + 1
UNION ALL SELECT player_name, start_season, 'unsplit' FROM ordered
    WHERE prev_end IS NOT NULL AND start_season = prev_end + 1
      AND scoring_class IS NOT DISTINCT FROM prev_class AND is_active IS NOT DISTINCT FROM prev_active
UNION ALL SELECT player_name, start_season, 'bad_class' FROM ordered
    WHERE scoring_class IS NULL OR scoring_class NOT IN ('star', 'good', 'average', 'bad')
