SELECT event_time::DATE AS date, hour(event_time)::INT AS hour,
       count(*) FILTER (broker_time < TIMESTAMP '2025-03-11 00:00:00') AS rows_after_first,
       count(*) AS rows_after_second,
       count(*) AS rows_after_third
FROM {{decoded_messages}}
GROUP BY ALL
