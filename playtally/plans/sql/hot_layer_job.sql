SELECT row_number() OVER (ORDER BY play_count DESC, window_start, song_id, title, artist)::INT AS rank,
       *,
       (SELECT count(*) FROM play_messages) AS archived_rows
FROM {{trending_stream}}
QUALIFY rank <= 10
