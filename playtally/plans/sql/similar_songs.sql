WITH heard AS (
    SELECT song_id, user_id, count(*) OVER (PARTITION BY song_id) AS listeners
    FROM song_plays
    WHERE song_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY song_id, user_id
)
SELECT a.song_id AS song_a, b.song_id AS song_b,
       a.listeners AS listeners_a, b.listeners AS listeners_b, count(*) AS shared_listeners,
       count(*) / (a.listeners + b.listeners - count(*)) AS similarity
FROM heard AS a
JOIN heard AS b ON a.user_id = b.user_id AND a.song_id < b.song_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3 AND 5 * count(*) >= a.listeners + b.listeners - count(*)
