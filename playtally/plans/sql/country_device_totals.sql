SELECT CASE grouping(country, device)
           WHEN 0 THEN 'country_device' WHEN 1 THEN 'country' WHEN 2 THEN 'device' ELSE 'all'
       END AS level,
       country, device, count(*) AS plays, count(*) FILTER (completed) AS completed_plays,
       count(DISTINCT user_id) AS listeners, sum(duration_ms)::BIGINT AS total_duration_ms
FROM song_plays
GROUP BY CUBE (country, device)
HAVING count(*) > 0
