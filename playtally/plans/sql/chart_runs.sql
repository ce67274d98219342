WITH breaks AS (
    SELECT *,
           min(rank) OVER (PARTITION BY title, artist) AS peak,
           lag(week_start) OVER (PARTITION BY title, artist ORDER BY week_start)
               IS DISTINCT FROM week_start - 7 AS starts_run
    FROM {{weekly_chart}}
), runs AS (
    SELECT *,
           max(week_start) FILTER (starts_run)
               OVER (PARTITION BY title, artist ORDER BY week_start) AS run_start
    FROM breaks
)
SELECT title, artist, count(*) AS weeks_on_chart, min(rank) AS peak_rank,
       count(*) FILTER (rank = peak) AS weeks_at_peak,
       min(week_start) AS first_week, max(week_start) AS last_week,
       max((week_start - run_start) // 7 + 1) AS longest_run
FROM runs
GROUP BY ALL
