SELECT * EXCLUDE (window_plays)
FROM {{trending_window_leaders}}
QUALIFY window_start = max(window_start) OVER ()
