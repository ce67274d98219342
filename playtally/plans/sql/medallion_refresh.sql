WITH clean AS (
    SELECT DISTINCT song_id, title, artist, user_id, event_time, duration_ms, completed, device, country
    FROM {{decoded_messages}}
    WHERE outcome = 'accepted'
)
SELECT event_time::DATE AS date, song_id, count(*) AS plays,
       count(*) FILTER (completed) AS completed_plays,
       count(DISTINCT user_id) AS listeners,
       sum(duration_ms)::BIGINT AS total_duration_ms
FROM clean
GROUP BY ALL
