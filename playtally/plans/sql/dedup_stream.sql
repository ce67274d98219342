SELECT DISTINCT * EXCLUDE (topic, msg_partition, msg_offset)
FROM {{decode_plays}}
WHERE song_id IS NOT NULL AND event_time IS NOT NULL
