WITH archived AS (
    SELECT song_id, title, artist, user_id, "timestamp", duration_ms, completed, device, country,
           event_time, if(broker_time < '2025-03-11', 1, 3) AS step
    FROM {{decoded_messages}}
), merged AS (
    SELECT song_id, title, artist, user_id, "timestamp", duration_ms, completed, device, country,
           event_time
    FROM {{timed_unsent_plays}}
    EXCEPT
    SELECT * EXCLUDE (step) FROM archived WHERE step = 1
)
SELECT event_time::DATE AS date, hour(event_time)::INT AS hour,
       count(*) FILTER (step = 1) AS rows_after_move,
       count(*) FILTER (step <= 2) AS rows_after_backfill, count(*) AS rows_after_resume
FROM (FROM archived UNION ALL SELECT *, 2 FROM merged)
GROUP BY ALL
