SELECT count(*) AS total_plays,
       count(DISTINCT song_id) AS unique_songs,
       count(DISTINCT user_id) AS unique_listeners,
       count(*) FILTER (completed) AS completed_plays,
       avg(completed::INT) AS completion_rate,
       sum(duration_ms)::BIGINT AS total_duration_ms,
       avg(duration_ms) AS mean_duration_ms,
       min(event_time) AS first_event,
       max(event_time) AS last_event
FROM {{lake_plays}}
