-- How often each song was followed by each other song within 30 minutes.
WITH triples AS (
    SELECT DISTINCT user_id, event_time, song_id
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND song_id IS NOT NULL
), steps AS (
    SELECT song_id, lead(song_id) OVER history AS next_song_id,
           lead(event_time) OVER history - event_time AS pause
    FROM triples
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, song_id)
)
SELECT song_id, next_song_id, count(*) AS transitions
FROM steps
WHERE song_id != next_song_id AND pause <= INTERVAL 30 MINUTE
GROUP BY ALL
