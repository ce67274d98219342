WITH retried AS (
    SELECT count(*) - 1 AS retries, min(broker_time) AS first_sent, max(broker_time) AS last_sent
    FROM {{decoded_messages}}
    WHERE song_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY song_id, title, artist, user_id, "timestamp", duration_ms, completed, device, country
    HAVING count(*) > 1
)
SELECT memory_minutes, count(retries) AS retried_plays,
       coalesce(sum(retries), 0)::BIGINT AS retries,
       count(*) FILTER (last_sent > first_sent + to_minutes(memory_minutes)) AS doubled_plays
FROM unnest([1, 10, 60, 1440]) AS memories(memory_minutes)
LEFT JOIN retried ON true
GROUP BY memory_minutes
