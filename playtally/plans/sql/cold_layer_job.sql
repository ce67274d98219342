SELECT row_number() OVER (ORDER BY count(*) DESC, title, artist)::INT AS rank,
       title, artist, count(*) AS play_count,
       (SELECT count(*) FROM song_plays) AS total_plays,
       (SELECT count(DISTINCT song_id) FROM song_plays) AS unique_songs
FROM song_plays
GROUP BY title, artist
QUALIFY rank <= 5
