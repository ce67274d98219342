WITH pairs AS (
    SELECT country, song_id, count(*) AS plays,
           sum(count(*)) OVER (PARTITION BY country) AS country_plays,
           sum(count(*)) OVER (PARTITION BY song_id) AS song_plays,
           sum(count(*)) OVER () AS all_plays
    FROM song_plays
    WHERE country IS NOT NULL AND song_id IS NOT NULL
    GROUP BY country, song_id
)
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY plays / song_plays DESC, plays DESC, song_id)::INT AS rank,
       song_id, plays, (plays * all_plays) / (country_plays * song_plays) AS lift
FROM pairs
WHERE plays >= 10
QUALIFY rank <= 5
