-- The lake, with event_time as a UTC wall clock.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
FROM song_plays
