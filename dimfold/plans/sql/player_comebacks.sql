--@include clean_facts replay snapshots
WITH items AS (
    SELECT player_name, s.season AS season FROM (
        SELECT player_name, unnest(season_stats) AS s FROM snapshots
        WHERE current_season = (SELECT max(current_season) FROM snapshots)
    )
),
pairs AS (
    SELECT player_name, season, lag(season) OVER (PARTITION BY player_name ORDER BY season) AS prev FROM items
)
SELECT player_name, CAST(count(*) AS INTEGER) AS n_gaps, CAST(max(season - prev - 1) AS INTEGER) AS longest_gap,
       CAST(min(season) AS INTEGER) AS first_comeback_season
FROM pairs WHERE prev IS NOT NULL AND season - prev > 1 GROUP BY player_name
