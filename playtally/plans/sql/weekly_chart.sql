WITH counts AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, title, artist,
           count(*) AS play_count, count(DISTINCT user_id) AS listeners
    FROM {{lake_plays}}
    WHERE event_time IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, title, artist)::INT AS rank,
       title, artist, play_count, listeners
FROM counts
QUALIFY rank <= 10
