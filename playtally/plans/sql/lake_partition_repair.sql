SELECT date AS old_date, hour AS old_hour,
       event_time::DATE AS new_date, hour(event_time)::INT AS new_hour,
       count(*) AS moved_rows,
       sum(count(*)) OVER (PARTITION BY new_date, new_hour)::BIGINT AS rows_after
FROM {{lake_plays}}
GROUP BY old_date, old_hour, new_date, new_hour
QUALIFY old_date IS DISTINCT FROM new_date OR old_hour IS DISTINCT FROM new_hour
