-- Every message with its JSON object (doc), its play, its event time and its outcome.
WITH texts AS (
    SELECT topic, msg_partition, msg_offset, msg_key, msg_value,
           make_timestamp(epoch_us(broker_time)) AS broker_time,
           try(decode(msg_value)) AS text
    FROM play_messages
), parsed AS (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text::JSON END AS value
    FROM texts
), objects AS (
    SELECT * EXCLUDE (value), CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc
    FROM parsed
), fields AS (
    SELECT *,
           doc ->> 'song_id' AS song_id,
           doc ->> 'title' AS title,
           doc ->> 'artist' AS artist,
           doc ->> 'user_id' AS user_id,
           doc ->> 'timestamp' AS "timestamp",
           CASE WHEN json_type(doc, 'duration_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'duration_ms' AS INT) END AS duration_ms,
           CASE WHEN json_type(doc, 'completed') = 'BOOLEAN'
                THEN (doc ->> 'completed') = 'true' END AS completed,
           doc ->> 'device' AS device,
           doc ->> 'country' AS country
    FROM objects
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM fields
)
SELECT *,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'duration_ms') IS NOT NULL AND duration_ms IS NULL THEN 'wrong_type'
            WHEN (doc ->> 'completed') IS NOT NULL AND completed IS NULL THEN 'wrong_type'
            WHEN coalesce(song_id, '') = '' THEN 'missing_song'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome
FROM timed
