WITH plays AS (
    SELECT song_id, event_time, true AS cold FROM {{lake_plays}}
    UNION ALL
    SELECT song_id, event_time, false FROM {{decoded_messages}} AS m
    WHERE NOT EXISTS (
        SELECT 1 FROM song_plays AS p
        WHERE (p.song_id, p.title, p.artist, p.user_id, p."timestamp",
               p.duration_ms, p.completed, p.device, p.country)
              IS NOT DISTINCT FROM
              (m.song_id, m.title, m.artist, m.user_id, m."timestamp",
               m.duration_ms, m.completed, m.device, m.country))
)
SELECT song_id, count(*) FILTER (cold) AS cold_plays, count(*) FILTER (NOT cold) AS hot_plays,
       count(*) AS total_plays, max(event_time) AS last_play
FROM plays
WHERE song_id IS NOT NULL
GROUP BY ALL
