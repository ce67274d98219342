WITH arrivals AS (
    SELECT topic, floor(epoch(broker_time) / 30)::BIGINT AS slot, 1 AS messages FROM play_messages
), midnights AS (
    SELECT topic, unnest(range(min(slot) // 2880, max(slot) // 2880 + 366)) * 2880, 0
    FROM arrivals
    GROUP BY topic
), slots AS (
    SELECT topic, slot, sum(messages) AS messages,
           sum(sum(messages)) OVER (PARTITION BY topic ORDER BY slot) AS arrived
    FROM (FROM arrivals UNION ALL FROM midnights)
    GROUP BY topic, slot
), queues AS (
    -- What has been taken is bounded by what had arrived at any moment plus the capacity since.
    SELECT topic, cap, make_timestamp(slot * 30000000)::DATE AS date, messages,
           arrived - cap * slot - min(arrived - messages - cap * slot) OVER timeline AS queue
    FROM slots, unnest([10, 100, 1000, 10000]) AS caps(cap)
    WINDOW timeline AS (PARTITION BY topic, cap ORDER BY slot)
)
SELECT topic, cap, date, sum(messages)::BIGINT AS messages, max(queue)::BIGINT AS peak_backlog,
       ceil(max(queue) / cap)::BIGINT * 30 AS longest_wait_seconds
FROM queues
WHERE queue > 0
GROUP BY topic, cap, date
