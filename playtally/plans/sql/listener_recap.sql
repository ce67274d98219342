WITH plays AS (
    SELECT *, date_trunc('month', event_time)::DATE AS month_start
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), counted AS (
    SELECT *,
           count(song_id) OVER (PARTITION BY user_id, month_start, song_id) AS of_song,
           count(artist) OVER (PARTITION BY user_id, month_start, artist) AS of_artist,
           count(device) OVER (PARTITION BY user_id, month_start, device) AS of_device
    FROM plays
)
SELECT user_id, month_start, count(*) AS plays, count(DISTINCT event_time::DATE) AS active_days,
       count(DISTINCT song_id) AS songs, sum(duration_ms)::BIGINT AS total_duration_ms,
       first(song_id ORDER BY of_song DESC, song_id) AS top_song_id,
       first(artist ORDER BY of_artist DESC, artist) AS top_artist,
       first(device ORDER BY of_device DESC, device) AS top_device
FROM counted
GROUP BY ALL
