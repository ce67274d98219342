WITH RECURSIVE names AS (
    SELECT DISTINCT song_id, lower(trim(title, ' ')) AS name, lower(trim(artist, ' ')) AS act
    FROM song_plays
    WHERE song_id != '' AND name != '' AND act != ''
), ids AS (
    SELECT song_id, count(*) AS plays FROM song_plays WHERE song_id != '' GROUP BY ALL
), reach AS (
    SELECT song_id, song_id AS other FROM ids
    UNION
    SELECT reach.song_id, b.song_id
    FROM reach
    JOIN names AS a ON a.song_id = reach.other
    JOIN names AS b USING (name, act)
)
SELECT reach.song_id, min(other) AS group_id, count(*) AS group_size,
       sum(plays)::BIGINT AS group_plays
FROM reach
JOIN ids ON ids.song_id = reach.other
GROUP BY ALL
