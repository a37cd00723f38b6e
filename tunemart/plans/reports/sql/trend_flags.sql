SELECT song_id, artist_id, date_id, is_trending, is_flopping
FROM {{flagged_links}}
