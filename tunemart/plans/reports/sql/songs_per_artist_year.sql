SELECT year, artist_id, name, count(*) AS total_songs_published
FROM {{existing_links}}
WHERE artist_role = 'Primary' AND year IS NOT NULL
GROUP BY ALL
