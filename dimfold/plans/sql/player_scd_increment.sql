--@include clean_facts replay snapshots player_versions
WITH next_rows AS (SELECT * FROM snapshots WHERE current_season = 2022),
open_rows AS (SELECT * FROM player_versions WHERE end_season = 2021)
SELECT player_name, scoring_class, is_active, start_season, end_season FROM player_versions WHERE end_season < 2021
UNION ALL
SELECT o.player_name, o.scoring_class, o.is_active, o.start_season,
       CASE WHEN n.player_name IS NOT NULL AND n.scoring_class IS NOT DISTINCT FROM o.scoring_class
                 AND n.is_active IS NOT DISTINCT FROM o.is_active THEN 2022 ELSE o.end_season END
FROM open_rows o LEFT JOIN next_rows n ON n.player_name = o.player_name
UNION ALL
SELECT n.player_name, n.scoring_class, n.is_active, 2022, 2022
FROM next_rows n LEFT JOIN open_rows o ON o.player_name = n.player_name
WHERE o.player_name IS NULL OR n.scoring_class IS DISTINCT FROM o.scoring_class OR n.is_active IS DISTINCT FROM o.is_active
