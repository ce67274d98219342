WITH absent AS (
    SELECT * FROM unsent_plays
    EXCEPT
    SELECT * EXCLUDE (event_time, date, hour) FROM song_plays
), offers AS (
    SELECT *, count(*) AS copies FROM {{timed_unsent_plays}} GROUP BY ALL
), folders AS (
    SELECT event_time::DATE AS date, hour(event_time)::INT AS hour,
           sum(copies)::BIGINT AS offered,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM absent AS a
               WHERE (a.song_id, a.title, a.artist, a.user_id, a."timestamp",
                      a.duration_ms, a.completed, a.device, a.country)
                     IS NOT DISTINCT FROM
                     (o.song_id, o.title, o.artist, o.user_id, o."timestamp",
                      o.duration_ms, o.completed, o.device, o.country))) AS inserted
    FROM offers AS o
    GROUP BY 1, 2
), sized AS (
    SELECT *,
           (SELECT count(*) FROM song_plays AS p
            WHERE p.date IS NOT DISTINCT FROM f.date
              AND p.hour IS NOT DISTINCT FROM f.hour) AS rows_before
    FROM folders AS f
)
SELECT *, rows_before + inserted AS rows_after
FROM sized
