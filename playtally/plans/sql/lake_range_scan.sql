SELECT *
FROM {{lake_plays}}
WHERE (date = DATE '2025-01-31' AND hour >= 18)
   OR (date = DATE '2025-02-01' AND hour IS NOT NULL)
   OR (date = DATE '2025-02-02' AND hour <= 5)
