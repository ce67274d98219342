WITH counts AS (
    SELECT date_trunc('month', date)::DATE AS month_start, title, artist, count(*) AS play_count
    FROM song_plays
    WHERE date IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY play_count DESC, title, artist)::INT AS rank,
       title, artist, play_count,
       play_count / sum(play_count) OVER (PARTITION BY month_start) AS share
FROM counts
QUALIFY rank <= 10
