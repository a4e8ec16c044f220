--@include clean_facts replay
SELECT * FROM replay WHERE current_season = (SELECT max(current_season) + 1 FROM players)
