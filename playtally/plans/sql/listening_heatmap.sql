WITH cells AS (
    SELECT country, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour, count(*) AS n
    FROM {{lake_plays}}
    WHERE country IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
), grid AS (
    SELECT country, weekday, unnest(range(24))::INT AS hour
    FROM (SELECT country, unnest(range(1, 8))::INT AS weekday FROM (SELECT DISTINCT country FROM cells))
)
SELECT country, weekday, hour, coalesce(n, 0) AS plays,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY country) AS share
FROM grid
LEFT JOIN cells USING (country, weekday, hour)
