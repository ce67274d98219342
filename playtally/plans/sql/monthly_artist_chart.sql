WITH artists AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start,
           coalesce(song_catalog.artist, plays.artist) AS artist,
           count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs, count(*) AS plays
    FROM {{lake_plays}} AS plays
    LEFT JOIN song_catalog USING (song_id)
    GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY listeners DESC, plays DESC, artist)::INT AS rank,
       artist, listeners, songs, plays
FROM artists
WHERE month_start IS NOT NULL AND artist IS NOT NULL
QUALIFY rank <= 10
