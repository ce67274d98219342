WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week,
           date_trunc('week', min(event_time) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {{lake_plays}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_listeners,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
