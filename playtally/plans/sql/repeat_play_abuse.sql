WITH triples AS (
    SELECT DISTINCT user_id, song_id, event_time, event_time::DATE AS date
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date, user_id, song_id, count(*) AS plays,
       min(event_time) AS first_play, max(event_time) AS last_play,
       count(*) / sum(count(*)) OVER (PARTITION BY date, song_id) AS share_of_song
FROM triples
GROUP BY date, user_id, song_id
QUALIFY plays >= 20
