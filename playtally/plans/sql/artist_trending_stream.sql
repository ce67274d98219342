SELECT window_start, window_end, song_catalog.artist, count(*) AS play_count,
       sum(duration_ms)::BIGINT AS total_duration_ms
FROM {{counted_messages}} AS plays
LEFT JOIN song_catalog USING (song_id)
GROUP BY ALL
