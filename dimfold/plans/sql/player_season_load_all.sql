--@include clean_facts replay snapshots
SELECT * FROM snapshots
