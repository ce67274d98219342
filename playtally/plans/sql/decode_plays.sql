SELECT topic, msg_partition, msg_offset, song_id, title, artist, user_id, "timestamp",
       duration_ms, completed, device, country, event_time
FROM {{decoded_messages}}
