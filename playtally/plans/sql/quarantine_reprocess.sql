WITH repaired AS (
    SELECT topic, msg_partition, msg_offset, doc, song_id, title, artist, user_id,
           regexp_replace("timestamp", '^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z?$', '\1 \2') AS "timestamp",
           CASE WHEN regexp_full_match(doc ->> 'duration_ms', '-?\d+')
                THEN try_cast(doc ->> 'duration_ms' AS INT) END AS duration_ms,
           CASE doc ->> 'completed' WHEN 'true' THEN true WHEN 'false' THEN false END AS completed,
           device, country
    FROM {{decoded_messages}}
    WHERE outcome != 'accepted'
), timed AS (
    SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time
    FROM repaired
    WHERE regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT * EXCLUDE (doc)
FROM timed
WHERE song_id != '' AND event_time IS NOT NULL
  AND (duration_ms IS NOT NULL OR (doc ->> 'duration_ms') IS NULL)
  AND (completed IS NOT NULL OR (doc ->> 'completed') IS NULL)
