--@include clean_facts replay snapshots
WITH items AS (
    SELECT player_name, s.season AS season,
           CASE WHEN s.pts > 20 THEN 'star' WHEN s.pts > 15 THEN 'good' WHEN s.pts > 10 THEN 'average' ELSE 'bad' END AS cls
    FROM (SELECT player_name, unnest(season_stats) AS s FROM snapshots
          WHERE current_season = (SELECT max(current_season) FROM snapshots))
),
pairs AS (
    SELECT lag(cls) OVER (PARTITION BY player_name ORDER BY season) AS from_class, cls AS to_class,
           lag(season) OVER (PARTITION BY player_name ORDER BY season) AS prev
    FROM items
)
SELECT from_class, to_class, count(*) AS n_transitions FROM pairs WHERE prev IS NOT NULL GROUP BY from_class, to_class
