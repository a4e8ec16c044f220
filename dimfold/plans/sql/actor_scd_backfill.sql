--@include actor_snapshots actor_versions
SELECT * FROM actor_versions
