WITH plays AS (
    SELECT song_id, country, event_time,
           min(event_time) OVER (PARTITION BY song_id, country) AS first_play
    FROM {{lake_plays}}
    WHERE song_id IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL
)
SELECT song_id, country, first_play,
       row_number() OVER (PARTITION BY song_id ORDER BY first_play, country)::INT AS arrival_order,
       (epoch_us(first_play) - epoch_us(min(first_play) OVER (PARTITION BY song_id))) // 1000000
           AS seconds_behind,
       count(*) FILTER (event_time < first_play + INTERVAL 168 HOUR) AS first_week_plays,
       count(*) AS plays
FROM plays
GROUP BY song_id, country, first_play
