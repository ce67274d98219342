SELECT row_number() OVER (
           PARTITION BY window_start ORDER BY play_count DESC, song_id, title, artist)::INT AS rank,
       *,
       sum(play_count) OVER (PARTITION BY window_start)::BIGINT AS window_plays
FROM {{trending_stream}}
QUALIFY rank <= 10
