-- The unsent plays with the event time that their timestamp gives.
SELECT *,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
FROM unsent_plays
