WITH plays AS (
    SELECT event_time AS starts, event_time + to_microseconds(duration_ms::BIGINT * 1000) AS ends
    FROM {{lake_plays}}
    WHERE event_time IS NOT NULL AND duration_ms > 0
), steps AS (
    SELECT starts AS moment, 1 AS step FROM plays
    UNION ALL
    SELECT ends, -1 FROM plays
    UNION ALL
    SELECT unnest(generate_series(starts::DATE, ends, INTERVAL 1 DAY)), 0 FROM plays
), levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS running
    FROM steps
    GROUP BY moment
)
SELECT moment::DATE AS date, running AS peak_plays, moment AS peak_time
FROM levels
WHERE running > 0
QUALIFY row_number() OVER (PARTITION BY date ORDER BY running DESC, moment) = 1
