SELECT topic, msg_partition,
       lag(msg_offset) OVER offsets + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER offsets - 1 AS missing_count,
       lag(broker_time) OVER offsets AS time_before,
       broker_time AS time_after
FROM {{decoded_messages}}
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
