SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id)::INT AS rank,
       next_song_id, transitions,
       transitions / sum(transitions) OVER (PARTITION BY song_id) AS probability
FROM {{transition_counts}}
QUALIFY rank <= 5
