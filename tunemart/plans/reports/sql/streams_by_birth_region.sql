-- Every primary link, with nulls for whatever it fails to reach.
SELECT melody_cat, lyrics_cat, region, coalesce(stream_1month, 0) AS streams
FROM song_artist
LEFT JOIN song_fact USING (song_id)
LEFT JOIN dim_category USING (category_id)
LEFT JOIN dim_artist USING (artist_id)
LEFT JOIN dim_geography ON artist_geo_id = birth_geo_id
WHERE artist_role = 'Primary'
