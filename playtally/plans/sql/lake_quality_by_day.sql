SELECT date, count(*) AS row_count,
       count(*) FILTER (coalesce(song_id, title, artist, user_id, "timestamp", device, country) IS NULL
                        AND duration_ms IS NULL AND completed IS NULL) AS blank_rows,
       count(*) FILTER (coalesce(song_id, '') = '') AS missing_song,
       count(*) FILTER (coalesce(user_id, '') = '') AS missing_user,
       count(*) FILTER (duration_ms NOT BETWEEN 30000 AND 300000) AS odd_duration,
       count(*) FILTER (device NOT IN ('mobile', 'desktop', 'smart_speaker', 'tablet')) AS odd_device,
       count(*) FILTER (
           country NOT IN ('US', 'UK', 'CA', 'AU', 'FR', 'DE', 'ES', 'BR', 'MX', 'JP')) AS odd_country,
       count(*) - count(DISTINCT (song_id, title, artist, user_id, "timestamp",
                                  duration_ms, completed, device, country)) AS repeated_rows
FROM song_plays
GROUP BY date
