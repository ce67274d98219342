WITH missing AS (
    SELECT range AS hour_start
    FROM range(TIMESTAMP '2024-12-30', TIMESTAMP '2025-03-10', INTERVAL 1 HOUR)
    EXCEPT
    SELECT date + to_hours(hour) FROM song_plays WHERE hour BETWEEN 0 AND 23
), runs AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM missing
)
SELECT min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours
FROM runs
GROUP BY run
