SELECT topic, msg_partition, msg_offset, outcome, song_id, event_time
FROM {{decoded_messages}}
