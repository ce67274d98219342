WITH counts AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, country, title, artist,
           count(*) AS play_count
    FROM {{lake_plays}}
    WHERE event_time IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
), worldwide AS (
    SELECT *, sum(play_count) OVER (PARTITION BY week_start, title, artist) AS world_count
    FROM counts
)
SELECT week_start, country,
       row_number() OVER (
           PARTITION BY week_start, country ORDER BY play_count DESC, title, artist)::INT AS rank,
       title, artist, play_count,
       dense_rank() OVER (
           PARTITION BY week_start ORDER BY world_count DESC, title, artist) AS global_rank
FROM worldwide
QUALIFY rank <= 10 AND country IS NOT NULL
