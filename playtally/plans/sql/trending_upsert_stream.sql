SELECT window_start, window_end, song_id, count(*) AS play_count, max(event_time) AS last_play
FROM {{counted_messages}}
WHERE song_id IS NOT NULL
GROUP BY ALL
