-- One row per existing song and artist, with the roles held and the song's number of artists.
SELECT *, count(*) OVER (PARTITION BY song_id) AS n_artists
FROM (
    SELECT song_id, artist_id, name, birth_date, year, category_id, stream_1month,
           bool_or(artist_role = 'Primary') AS is_primary,
           bool_or(artist_role = 'Featured') AS is_featured
    FROM {{existing_links}}
    GROUP BY ALL
)
