WITH latest AS (
    SELECT song_id, title, artist, event_time
    FROM {{decode_plays}}
    WHERE song_id != '' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY event_time DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT song_id, coalesce(c.title, latest.title) AS title, coalesce(c.artist, latest.artist) AS artist,
       weight, weight IS NOT NULL AS listed, event_time AS last_play
FROM song_catalog AS c
FULL JOIN latest USING (song_id)
