WITH plays AS (
    SELECT song_id, event_time, completed, duration_ms FROM {{lake_plays}}
    UNION ALL
    SELECT song_id, event_time, completed, duration_ms FROM {{decoded_messages}}
    WHERE broker_time >= TIMESTAMP '2025-03-10 00:00:00'
)
SELECT event_time::DATE AS date, song_id, count(*) AS plays,
       count(*) FILTER (completed) AS completed_plays,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM plays
WHERE song_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
