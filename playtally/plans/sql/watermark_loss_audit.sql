WITH fronts AS (
    SELECT window_end,
           max(event_time) OVER (
               ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {{counted_messages}}
), judged AS (
    SELECT delay_minutes, window_end, window_end + to_minutes(delay_minutes) <= front AS lost
    FROM (VALUES (1), (10), (60), (1440)) AS delays (delay_minutes)
    LEFT JOIN fronts ON true
)
SELECT delay_minutes, count(window_end) AS plays, count(*) FILTER (lost) AS lost_plays,
       count(DISTINCT window_end) FILTER (lost) AS windows_affected,
       lost_plays / nullif(plays, 0) AS lost_share
FROM judged
GROUP BY delay_minutes
