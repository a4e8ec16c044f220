--@include clean_facts
SELECT season, CAST(rank AS INTEGER) AS rank, player_name, pts FROM (
    SELECT season, player_name, pts, row_number() OVER (PARTITION BY season ORDER BY pts DESC, player_name ASC) AS rank
    FROM clean_facts WHERE pts IS NOT NULL
) WHERE rank <= 10
