WITH paid AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, user_id,
           coalesce(song_catalog.artist, plays.artist) AS credited
    FROM {{lake_plays}} AS plays
    LEFT JOIN song_catalog USING (song_id)
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND duration_ms >= 30000
      AND credited IS NOT NULL
), worth AS (
    SELECT month_start, credited,
           1 / count(*) OVER month AS by_play,
           1 / count(*) OVER account / count(DISTINCT user_id) OVER month AS by_listener
    FROM paid
    WINDOW month AS (PARTITION BY month_start), account AS (PARTITION BY month_start, user_id)
)
SELECT month_start, credited AS artist, count(*) AS plays,
       fsum(by_play) AS play_share, fsum(by_listener) AS listener_share
FROM worth
GROUP BY ALL
