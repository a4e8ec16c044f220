WITH ordered AS (
    SELECT *, lag(end_year) OVER w AS prev_end, lag(quality_class) OVER w AS prev_class,
           lag(is_active) OVER w AS prev_active, lag(start_year) OVER w AS prev_start
    FROM actors_scd WINDOW w AS (PARTITION BY actorid ORDER BY start_year, end_year)
)
SELECT actorid, start_year, 'inverted' AS problem FROM ordered WHERE start_year > end_year
UNION ALL SELECT actorid, start_year, 'overlap' FROM ordered WHERE prev_end IS NOT NULL AND start_year <= prev_end
UNION ALL SELECT actorid, start_year, 'gap' FROM ordered WHERE prev_end IS NOT NULL AND start_year > prev_end + 1
UNION ALL SELECT actorid, start_year, 'unsplit' FROM ordered
    WHERE prev_end IS NOT NULL AND start_year = prev_end + 1
      AND quality_class IS NOT DISTINCT FROM prev_class AND is_active IS NOT DISTINCT FROM prev_active
UNION ALL SELECT actorid, start_year, 'bad_class' FROM ordered
    WHERE quality_class IS NULL OR quality_class NOT IN ('star', 'good', 'average', 'bad')
