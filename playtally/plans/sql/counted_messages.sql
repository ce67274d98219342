-- The completed plays of the stream that have an event time, each with its ten-minute window.
SELECT *,
       time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM {{decoded_messages}}
WHERE completed AND event_time IS NOT NULL
