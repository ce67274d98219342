WITH plays AS (
    SELECT song_id, event_time, max(event_time) OVER () AS as_of
    FROM {{counted_messages}}
    WHERE song_id IS NOT NULL
), scores AS (
    SELECT song_id, sum(pow(0.5, (epoch(as_of) - epoch(event_time)) / 21600)) AS score,
           count(*) AS play_count, max(event_time) AS last_play, as_of
    FROM plays
    GROUP BY ALL
)
SELECT * REPLACE (if(score < 1e-300, 0, score) AS score)
FROM scores
