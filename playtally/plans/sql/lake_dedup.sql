SELECT *, count(*) AS copies
FROM {{lake_plays}}
GROUP BY ALL
