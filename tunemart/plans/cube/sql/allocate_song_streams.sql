SELECT song_id, artist_id, n_artists::INTEGER AS n_artists,
       CASE WHEN n_artists = 1 THEN 10 ELSE 8 * is_primary::INTEGER + 2 * is_featured::INTEGER END / 10
           AS weight,
       weight * stream_1month AS allocated_streams
FROM {{song_credits}}
