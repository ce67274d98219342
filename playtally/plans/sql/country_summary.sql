SELECT country, count(*) AS plays,
       count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT user_id) AS listeners,
       avg(completed::INT) AS completion_rate,
       sum(duration_ms)::BIGINT AS total_duration_ms,
       avg(duration_ms) AS mean_duration_ms
FROM song_plays
GROUP BY country
