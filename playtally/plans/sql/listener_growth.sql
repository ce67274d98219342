WITH active AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS debut
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, week_start
), carried AS (
    SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT week_start,
       count(debut) AS active_listeners,
       count(*) FILTER (debut) AS new_listeners,
       count(debut) FILTER (was_active) AS retained_listeners,
       count(*) FILTER (NOT debut AND was_active IS NULL) AS returned_listeners,
       count(*) FILTER (debut IS NULL) AS lost_listeners
FROM active
FULL JOIN carried USING (user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM active)
GROUP BY ALL
