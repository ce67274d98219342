WITH leads AS (
    SELECT date_trunc('hour', broker_time) AS hour_start, user_id,
           (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 AS lead_seconds,
           ceil(lead_seconds / 900)::BIGINT * 15 AS lead_minutes,
           count(*) OVER (PARTITION BY hour_start) AS hour_messages
    FROM {{decoded_messages}}
    WHERE event_time IS NOT NULL
)
SELECT hour_start, lead_minutes, count(*) AS messages, count(DISTINCT user_id) AS listeners,
       max(lead_seconds) AS greatest_lead_seconds, count(*) / any_value(hour_messages) AS share
FROM leads
WHERE lead_minutes > 0
GROUP BY hour_start, lead_minutes
