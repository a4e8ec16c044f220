--@include clean_facts replay snapshots played
WITH cohorts AS (SELECT debut, count(*) AS n_players FROM debuts GROUP BY debut),
cells AS (SELECT debut, n_players, unnest(generate_series(0, (SELECT hi FROM span) - debut)) AS k FROM cohorts)
SELECT c.debut AS debut_season, CAST(c.k AS INTEGER) AS seasons_after, any_value(c.n_players) AS n_players,
       count(p.player_name) AS n_playing, count(p.player_name) / any_value(c.n_players) AS retention
FROM cells c
LEFT JOIN (SELECT * FROM played JOIN debuts USING (player_name)) p ON p.debut = c.debut AND p.season = c.debut + c.k
GROUP BY c.debut, c.k
