credits AS (
    SELECT * FROM actor_films WHERE actorid IS NOT NULL
),
actor_first AS (
    SELECT actorid, min(year) AS first, min(actor) FILTER (WHERE year <= 2022) AS actor
    FROM credits GROUP BY actorid HAVING min(year) <= 2022
),
actor_grid AS (
    SELECT actorid, actor, unnest(generate_series(greatest(first, 1970), 2022)) AS y FROM actor_first
),
in_span AS (
    SELECT *, CASE WHEN rating IS NULL THEN NULL WHEN rating = 0 THEN CAST(0 AS DECIMAL(20, 10))
                   ELSE CAST(round(rating::DOUBLE, 5 - CAST(floor(log10(abs(rating::DOUBLE))) AS INTEGER)) AS DECIMAL(20, 10))
              END AS r6
    FROM credits WHERE year BETWEEN 1970 AND 2022
),
actor_running AS (
    SELECT g.actorid, g.actor, g.y,
        list({'year': c.year, 'film': c.film, 'filmid': c.filmid, 'votes': c.votes, 'rating': c.rating}
             ORDER BY c.year ASC NULLS FIRST, c.film ASC NULLS FIRST, c.filmid ASC NULLS FIRST,
                      c.votes ASC NULLS FIRST, c.rating ASC NULLS FIRST) FILTER (WHERE c.year IS NOT NULL) AS films,
        sum(c.r6) AS rating_sum, count(c.r6) AS rating_count, count(c.year) AS n_films, max(c.year) AS last_year
    FROM actor_grid g LEFT JOIN in_span c ON c.actorid = g.actorid AND c.year <= g.y
    GROUP BY g.actorid, g.actor, g.y
),
actor_snap AS (
    SELECT actor, actorid,
        coalesce(films, []::STRUCT("year" INTEGER, film VARCHAR, filmid VARCHAR, votes INTEGER, rating FLOAT)[]) AS films,
        CASE WHEN rating_count > 0 THEN CAST(rating_sum / rating_count AS DOUBLE) END AS avg_rating,
        CASE WHEN rating_count > 0 AND rating_sum > 8 * rating_count THEN 'star'
             WHEN rating_count > 0 AND rating_sum > 7 * rating_count THEN 'good'
             WHEN rating_count > 0 AND rating_sum > 6 * rating_count THEN 'average'
             ELSE 'bad' END AS quality_class,
        CASE WHEN last_year IS NULL THEN NULL ELSE last_year = y END AS is_active,
        CAST(y AS INTEGER) AS current_year,
        CAST(n_films AS INTEGER) AS n_films
    FROM actor_running
)
