--@include clean_facts replay
SELECT * FROM replay
