SELECT window_start, window_end, song_id, title, artist, count(*) AS play_count
FROM {{counted_messages}}
GROUP BY ALL
