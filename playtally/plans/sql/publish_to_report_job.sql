SELECT row_number() OVER (ORDER BY count(*) DESC, title, artist)::INT AS rank,
       title, artist, count(*) AS play_count,
       count(event_time) FILTER (completed) AS hot_plays,
       (SELECT count(*) FROM unsent_plays) AS total_plays,
       (SELECT count(DISTINCT song_id) FROM unsent_plays) AS unique_songs
FROM {{timed_unsent_plays}}
GROUP BY title, artist
QUALIFY rank <= 5
