WITH spans AS (
    SELECT DISTINCT user_id, device, country, epoch_us(event_time) AS began,
           began + least(duration_ms, 300000) * 1000 AS ended
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND device IS NOT NULL
      AND country IS NOT NULL AND duration_ms > 0
), stretches AS (
    SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) - moment AS length
    FROM (SELECT user_id, began AS moment FROM spans UNION SELECT user_id, ended FROM spans)
), active AS (
    SELECT user_id, moment, length, count(DISTINCT (device, country)) AS places
    FROM stretches JOIN spans USING (user_id)
    WHERE began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT user_id, (sum(length) // 1000)::BIGINT AS listening_ms,
       (sum(length) FILTER (places > 1) // 1000)::BIGINT AS shared_ms, max(places) AS peak_places,
       make_timestamp(min(moment) FILTER (places > 1)) AS first_shared
FROM active
GROUP BY user_id
HAVING peak_places > 1
