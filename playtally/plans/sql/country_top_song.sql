SELECT country, title, artist, count(*) AS play_count,
       sum(count(*)) OVER (PARTITION BY country)::BIGINT AS country_plays
FROM song_plays
WHERE country IS NOT NULL AND title IS NOT NULL
GROUP BY country, title, artist
QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, title, artist) = 1
