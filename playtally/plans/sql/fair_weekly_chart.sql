WITH ordinary AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, title, artist,
           row_number() OVER (
               PARTITION BY week_start ORDER BY count(*) DESC, title, artist)::INT AS rank
    FROM {{lake_plays}}
    WHERE event_time IS NOT NULL AND title IS NOT NULL
    GROUP BY week_start, title, artist
), daily AS (
    SELECT event_time::DATE AS day, title, artist, user_id,
           least(count(DISTINCT event_time), 3) AS plays
    FROM {{lake_plays}}
    WHERE event_time IS NOT NULL AND title IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, title, artist,
           sum(plays)::BIGINT AS counted_plays
    FROM daily
    GROUP BY ALL
), fair AS (
    SELECT week_start,
           row_number() OVER (
               PARTITION BY week_start ORDER BY counted_plays DESC, title, artist)::INT AS rank,
           title, artist, counted_plays
    FROM weekly
    QUALIFY rank <= 10
)
SELECT fair.*, ordinary.rank AS ordinary_rank
FROM fair
LEFT JOIN ordinary
    ON fair.week_start = ordinary.week_start
    AND fair.title = ordinary.title
    AND fair.artist IS NOT DISTINCT FROM ordinary.artist
