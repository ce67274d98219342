WITH fanned AS (
    SELECT song_id, title, artist,
           time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM {{lake_plays}}
    WHERE completed AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       song_id, title, artist, count(*) AS play_count
FROM fanned
GROUP BY ALL
