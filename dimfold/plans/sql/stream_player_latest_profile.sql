SELECT player_name, max(season) AS last_season, count(DISTINCT season) AS n_seasons,
       max({'t': loaded_at, 's': season, 'v': height}) FILTER (WHERE height IS NOT NULL).v AS height,
       max({'t': loaded_at, 's': season, 'v': college}) FILTER (WHERE college IS NOT NULL).v AS college,
       max({'t': loaded_at, 's': season, 'v': country}) FILTER (WHERE country IS NOT NULL).v AS country
FROM player_seasons GROUP BY player_name
