WITH days AS (
    SELECT DISTINCT user_id, event_time::DATE AS day,
           min(event_time) OVER (PARTITION BY user_id)::DATE AS first_day
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), calendar AS (
    SELECT range::DATE AS date FROM range(DATE '2024-12-30', DATE '2025-03-10', INTERVAL 1 DAY)
)
SELECT date,
       count(DISTINCT user_id) FILTER (day = date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d,
       count(DISTINCT user_id) FILTER (first_day = date) AS new_listeners
FROM calendar
LEFT JOIN days ON day BETWEEN date - 29 AND date
GROUP BY date
