WITH active AS (
    SELECT DISTINCT user_id AS kept_id FROM {{lake_plays}} WHERE event_time >= '2025-02-08'
), plays AS (
    SELECT 'current' AS lake, date, user_id FROM song_plays
    UNION ALL
    SELECT 'legacy', date, user_id FROM legacy_plays
)
SELECT lake, date, count(user_id) - count(kept_id) AS erased_rows,
       count(DISTINCT user_id) - count(DISTINCT kept_id) AS erased_listeners, count(*) AS row_count,
       count(*) - count(kept_id) AS anonymous_rows, count(DISTINCT kept_id) AS listeners
FROM plays LEFT JOIN active ON user_id = kept_id
GROUP BY lake, date
