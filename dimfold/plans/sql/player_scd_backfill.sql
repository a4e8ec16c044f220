--@include clean_facts replay snapshots player_versions
SELECT * FROM player_versions
