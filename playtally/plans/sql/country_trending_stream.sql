WITH fanned AS (
    SELECT country, song_id, window_start - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM {{counted_messages}}
    WHERE country IS NOT NULL AND song_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country,
       row_number() OVER (
           PARTITION BY window_start, country ORDER BY count(*) DESC, song_id)::INT AS rank,
       song_id, count(*) AS play_count
FROM fanned
GROUP BY window_start, country, song_id
QUALIFY rank <= 3
