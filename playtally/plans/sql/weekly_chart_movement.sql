WITH chart AS {{weekly_chart}}
SELECT now.week_start, now.rank, now.title, now.artist, now.play_count,
       previous.rank AS previous_rank,
       CASE WHEN now.rank < previous.rank THEN 'up'
            WHEN now.rank > previous.rank THEN 'down'
            WHEN now.rank = previous.rank THEN 'same'
            WHEN now.week_start > min(now.week_start) OVER (PARTITION BY now.title, now.artist)
            THEN 'return'
            ELSE 'new' END AS movement
FROM chart AS now
LEFT JOIN chart AS previous
       ON previous.week_start = now.week_start - 7
      AND previous.title = now.title
      AND previous.artist IS NOT DISTINCT FROM now.artist
