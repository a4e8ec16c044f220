--@include clean_facts replay snapshots played
WITH seasons AS (SELECT unnest(generate_series(lo, hi)) AS s FROM span),
state AS (
    SELECT s, debut, now.season IS NOT NULL AS plays, before.season IS NOT NULL AS played
    FROM seasons JOIN debuts ON debut <= s
    LEFT JOIN played now ON now.player_name = debuts.player_name AND now.season = s
    LEFT JOIN played before ON before.player_name = debuts.player_name AND before.season = s - 1
)
SELECT CAST(s AS INTEGER) AS season, count(*) FILTER (debut = s) AS n_new, count(*) FILTER (plays AND played) AS n_stayed,
       count(*) FILTER (plays AND NOT played AND debut < s) AS n_returned, count(*) FILTER (played AND NOT plays) AS n_dropped,
       count(*) FILTER (NOT played AND NOT plays) AS n_idle
FROM state GROUP BY s
