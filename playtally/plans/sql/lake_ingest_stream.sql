SELECT * EXCLUDE (topic, msg_partition, msg_offset),
       event_time::DATE AS date, hour(event_time)::INT AS hour
FROM {{decode_plays}}
