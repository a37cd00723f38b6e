WITH keys AS (
    SELECT 'song_fact.song_id' AS subject, song_id AS key FROM song_fact
    UNION ALL SELECT 'dim_artist.artist_id', artist_id FROM dim_artist
    UNION ALL SELECT 'dim_album.album_id', album_id FROM dim_album
    UNION ALL SELECT 'dim_category.category_id', category_id FROM dim_category
    UNION ALL SELECT 'dim_geography.artist_geo_id', artist_geo_id FROM dim_geography
),
pointers AS (
    SELECT 'song_fact.album_id' AS subject, 'dim_album.album_id' AS parent, album_id AS key
    FROM song_fact
    UNION ALL SELECT 'song_fact.category_id', 'dim_category.category_id', category_id FROM song_fact
    UNION ALL SELECT 'song_artist.song_id', 'song_fact.song_id', song_id FROM song_artist
    UNION ALL SELECT 'song_artist.artist_id', 'dim_artist.artist_id', artist_id FROM song_artist
    UNION ALL SELECT 'dim_artist.current_geo_id', 'dim_geography.artist_geo_id', current_geo_id
              FROM dim_artist
    UNION ALL SELECT 'dim_artist.birth_geo_id', 'dim_geography.artist_geo_id', birth_geo_id
              FROM dim_artist
),
texts AS (
    SELECT 'song_fact.track_id' AS subject, 50 AS longest, true AS required, track_id AS text
    FROM song_fact
    UNION ALL SELECT 'dim_artist.id_author', 50, true, id_author FROM dim_artist
    UNION ALL SELECT 'dim_album.id_album', 50, true, id_album FROM dim_album
    UNION ALL SELECT 'song_fact.title', 255, true, title FROM song_fact
    UNION ALL SELECT 'dim_artist.name', 255, true, name FROM dim_artist
    UNION ALL SELECT 'dim_album.album_name', 255, false, album_name FROM dim_album
    UNION ALL SELECT 'song_artist.artist_role', NULL, true, artist_role FROM song_artist
),
credits AS (
    SELECT count(*) FILTER (artist_role = 'Primary') AS primaries
    FROM song_fact LEFT JOIN song_artist USING (song_id) GROUP BY song_id
),
checks AS (
    SELECT 'primary_key' AS rule, subject,
           key IS NULL OR count(*) OVER (PARTITION BY subject, key) > 1 AS is_broken
    FROM keys
    UNION ALL
    SELECT 'foreign_key', subject, key IS NOT NULL AND NOT EXISTS (
               FROM keys WHERE keys.subject = pointers.parent AND keys.key = pointers.key)
    FROM pointers
    UNION ALL SELECT 'length', subject, length(text) > longest FROM texts WHERE longest IS NOT NULL
    UNION ALL SELECT 'required', subject, coalesce(trim(text, {{white_space}}), '') = ''
              FROM texts WHERE required
    UNION ALL SELECT 'no_primary', 'song_fact.song_id', primaries = 0 FROM credits
    UNION ALL SELECT 'many_primaries', 'song_fact.song_id', primaries > 1 FROM credits
)
SELECT rule, subject, count(*) FILTER (is_broken) AS violations FROM checks GROUP BY ALL
