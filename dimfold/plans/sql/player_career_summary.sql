--@include clean_facts replay snapshots
WITH items AS (
    SELECT player_name, unnest(season_stats) AS s FROM snapshots
    WHERE current_season = (SELECT max(current_season) FROM snapshots)
)
SELECT player_name, min(s.season) AS first_season, max(s.season) AS last_season, count(*) AS seasons_played,
       sum(s.gp) AS total_gp, avg(s.pts::DOUBLE) AS career_pts
FROM items GROUP BY player_name
