WITH clocks AS (
    SELECT CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS clock
    FROM song_plays
), readings AS (
    -- DuckDB takes the later of two instants that show the same time.
    SELECT clock, timezone('America/New_York', clock) AS later, later - INTERVAL 1 HOUR AS earlier
    FROM clocks
), instants AS (
    SELECT make_timestamp(epoch_us(
               if(timezone('America/New_York', earlier) = clock, earlier, later))) AS event_time
    FROM readings
)
SELECT event_time::DATE AS date, hour(event_time)::INT AS hour, count(*) AS row_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM instants
GROUP BY ALL
