--@include clean_facts replay
SELECT player_name, current_season, height, college, country, draft_year, draft_round, draft_number FROM replay
