SELECT song_id,
       count(*) FILTER (age <= 6) AS plays_7d,
       count(*) FILTER (age BETWEEN 7 AND 13) AS plays_previous_7d,
       count(*) FILTER (age <= 29) AS plays_30d,
       (plays_7d - plays_previous_7d) / nullif(plays_previous_7d, 0) AS growth,
       min(age)::INT AS days_since_last_play
FROM (SELECT song_id, DATE '2025-03-09' - event_time::DATE AS age FROM {{lake_plays}})
WHERE song_id IS NOT NULL AND age >= 0
GROUP BY song_id
