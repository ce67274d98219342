SELECT window_start, window_end, song_id, title, artist,
       count(*) FILTER (broker_time < window_end + INTERVAL 10 MINUTE) AS hot_count,
       count(*) AS cold_count,
       cold_count - hot_count AS difference
FROM {{counted_messages}}
GROUP BY window_start, window_end, song_id, title, artist
HAVING difference != 0
