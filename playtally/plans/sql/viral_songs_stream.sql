WITH counts AS {{trending_upsert_stream}}
SELECT now.window_start, now.window_end, now.song_id, now.play_count,
       coalesce(sum(past.play_count), 0)::BIGINT AS previous_hour_plays,
       now.play_count / (sum(past.play_count) / 6) AS surge
FROM counts AS now
LEFT JOIN counts AS past
       ON past.song_id = now.song_id
      AND past.window_start >= now.window_start - INTERVAL 1 HOUR
      AND past.window_start < now.window_start
GROUP BY 1, 2, 3, 4
HAVING now.play_count >= 5 AND 6 * now.play_count >= 3 * previous_hour_plays
