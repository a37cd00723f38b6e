WITH artists AS (
    SELECT *, max(artist_id) OVER (PARTITION BY id_author) AS standing_id FROM {{build_artist_dim}}
),
names AS (
    SELECT lower(name) AS known, min(artist_id) AS first_id, arg_max(standing_id, artist_id) AS artist_id
    FROM artists GROUP BY 1
),
songs AS (
    SELECT ordinal, row_number() OVER (ORDER BY ordinal) AS song_id, standing_id AS primary_id
    FROM raw_tracks
    LEFT JOIN (SELECT DISTINCT id_author, standing_id FROM artists WHERE NOT is_stub)
           ON id_author = id_artist
),
mentions AS (SELECT ordinal, lower(name) AS text FROM {{featured_mentions}}),
resolved AS (
    SELECT text, first(artist_id ORDER BY known <> text, first_id) AS artist_id
    FROM (SELECT DISTINCT text FROM mentions) JOIN names ON contains(known, text)
    GROUP BY text
)
SELECT song_id, primary_id AS artist_id, 'Primary' AS artist_role FROM songs WHERE primary_id IS NOT NULL
UNION ALL
SELECT song_id, artist_id, 'Featured'
FROM songs JOIN mentions USING (ordinal) JOIN resolved USING (text)
WHERE artist_id IS DISTINCT FROM primary_id
