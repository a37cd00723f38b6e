WITH texts (subject, longest, required, text) AS (
    SELECT 'song_fact.track_id', 50, true, track_id FROM song_fact
    UNION ALL SELECT 'dim_artist.id_author', 50, true, id_author FROM dim_artist
    UNION ALL SELECT 'dim_album.id_album', 50, true, id_album FROM dim_album
    UNION ALL SELECT 'song_fact.title', 255, true, title FROM song_fact
    UNION ALL SELECT 'dim_artist.name', 255, true, name FROM dim_artist
    UNION ALL SELECT 'dim_album.album_name', 255, false, album_name FROM dim_album
    UNION ALL SELECT 'song_artist.artist_role', NULL, true, artist_role FROM song_artist
),
loaded AS (
    SELECT *, CASE WHEN lower(trim(text, {{white_space}})) NOT IN ('', 'null')
                   THEN length(replace(text, chr(13) || chr(10), chr(10))) END AS size
    FROM texts
)
SELECT 'null' AS finding, table_name || '.' || column_name AS subject, n_nulls AS n_found, n_rows
FROM {{reload_warehouse}}
UNION ALL
SELECT 'required', subject, count(*) - count(size), count(*) FROM loaded WHERE required GROUP BY 2
UNION ALL
SELECT 'length', subject, count(*) FILTER (size > longest), count(*)
FROM loaded WHERE longest IS NOT NULL GROUP BY 2
