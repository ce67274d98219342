WITH messages AS (
    SELECT topic, msg_partition, date_trunc('hour', broker_time) AS hour_start,
           coalesce(octet_length(msg_value), 0) AS bytes,
           floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms,
           count(*) OVER (
               PARTITION BY topic, msg_partition, time_bucket(INTERVAL 30 SECOND, broker_time)) AS in_slot
    FROM {{decoded_messages}}
)
SELECT topic, msg_partition, hour_start, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS share,
       sum(bytes)::BIGINT AS value_bytes, max(in_slot) AS peak_30s,
       count(*) FILTER (lag_ms > 600000) AS late_messages, max(lag_ms) AS max_lag_ms
FROM messages
GROUP BY topic, msg_partition, hour_start
