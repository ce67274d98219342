WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER history > INTERVAL 30 MINUTE AS starts_anew
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (starts_anew) OVER history AS session_number
    FROM marked
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS plays, count(*) FILTER (completed) AS completed_plays,
       count(DISTINCT song_id) AS songs, sum(duration_ms)::BIGINT AS total_duration_ms
FROM numbered
GROUP BY ALL
