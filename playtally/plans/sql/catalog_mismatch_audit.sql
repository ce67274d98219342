WITH songs AS (
    SELECT coalesce(p.song_id, c.song_id) AS song_id,
           count(p.song_id) AS plays,
           count(DISTINCT (p.title, p.artist)) FILTER (p.song_id IS NOT NULL) AS spellings,
           CASE WHEN count(c.song_id) > 0 THEN count(p.song_id) FILTER (
               p.title IS DISTINCT FROM c.title OR p.artist IS DISTINCT FROM c.artist)
           END AS mismatched_plays
    FROM (SELECT * FROM song_plays WHERE song_id IS NOT NULL) AS p
    FULL JOIN song_catalog AS c ON p.song_id = c.song_id
    GROUP BY 1
)
SELECT song_id,
       CASE WHEN mismatched_plays IS NULL THEN 'unlisted'
            WHEN plays = 0 THEN 'unplayed'
            WHEN mismatched_plays > 0 THEN 'mismatch'
            ELSE 'ok' END AS status,
       plays, spellings, mismatched_plays
FROM songs
