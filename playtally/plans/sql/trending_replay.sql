SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       song_id, title, artist, count(*) AS play_count
FROM {{lake_plays}}
WHERE completed AND event_time IS NOT NULL
GROUP BY ALL
