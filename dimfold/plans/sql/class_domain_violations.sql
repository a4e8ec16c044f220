SELECT 'players' AS table_name, 'scoring_class' AS column_name, scoring_class AS value, count(*) AS n_rows
FROM players WHERE scoring_class IS NOT NULL AND scoring_class NOT IN ('star', 'good', 'average', 'bad')
GROUP BY scoring_class
UNION ALL
SELECT 'actors_scd', 'quality_class', quality_class, count(*)
FROM actors_scd WHERE quality_class IS NOT NULL AND quality_class NOT IN ('star', 'good', 'average', 'bad')
GROUP BY quality_class
