--@include counted_facts replay
SELECT * FROM replay
