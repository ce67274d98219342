SELECT window_start, window_end, song_id, title, artist, count(*) AS play_count,
       count(*) FILTER (broker_time < TIMESTAMP '2025-03-11 00:05:00') AS count_at_stop
FROM {{counted_messages}}
GROUP BY ALL
