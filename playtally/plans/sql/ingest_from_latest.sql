SELECT topic, msg_partition,
       count(*) FILTER (NOT taken) AS skipped,
       count(*) FILTER (taken) AS archived,
       min(msg_offset) FILTER (taken) AS first_offset,
       max(msg_offset) FILTER (taken) AS last_offset
FROM (SELECT *, broker_time >= TIMESTAMP '2025-03-10 12:00:00' AS taken FROM {{decoded_messages}})
GROUP BY ALL
