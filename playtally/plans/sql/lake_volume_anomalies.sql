WITH hours AS (
    SELECT date, hour, count(*) AS row_count,
           median(count(*)) OVER (PARTITION BY dayofweek(date), hour) AS usual_rows
    FROM song_plays
    WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23
    GROUP BY date, hour
), misses AS (
    SELECT *, abs(row_count - usual_rows) / sqrt(usual_rows) AS miss FROM hours
)
SELECT * EXCLUDE (miss), if(row_count < usual_rows, 'thin', 'swollen') AS finding
FROM misses
QUALIFY (row_count * 1.5 <= usual_rows OR row_count >= usual_rows * 1.5)
    AND miss > 4 * greatest(1, 1.4826 * median(miss) OVER (PARTITION BY hour))
