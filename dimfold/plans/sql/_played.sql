played AS (
    SELECT DISTINCT player_name, s.season AS season FROM (
        SELECT player_name, unnest(season_stats) AS s FROM snapshots
        WHERE current_season = (SELECT max(current_season) FROM snapshots)
    ) WHERE s.season IS NOT NULL
),
debuts AS (SELECT player_name, min(season) AS debut FROM played GROUP BY player_name),
span AS (SELECT (SELECT min(season) FROM played) AS lo, (SELECT max(current_season) FROM snapshots) AS hi)
