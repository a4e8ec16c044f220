SELECT actor, actorid, year, film, filmid, votes, rating, loaded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY actorid, filmid
        ORDER BY loaded_at DESC, votes DESC NULLS LAST, rating DESC NULLS LAST, year DESC NULLS LAST,
                 actor DESC NULLS LAST, film DESC NULLS LAST
    ) AS rn
    FROM actor_films WHERE actorid IS NOT NULL
) WHERE rn = 1
