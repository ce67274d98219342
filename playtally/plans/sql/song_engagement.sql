SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (own_plays > 1) AS repeat_listeners,
       avg(completed::INT) AS completion_rate,
       min(duration_ms) AS min_duration_ms, max(duration_ms) AS max_duration_ms,
       avg(duration_ms) AS mean_duration_ms, median(duration_ms::DOUBLE) AS median_duration_ms
FROM (SELECT *, count(*) OVER (PARTITION BY song_id, user_id) AS own_plays FROM song_plays)
WHERE song_id IS NOT NULL
GROUP BY song_id
