-- The raw tracks with their text as the warehouse stores it, and their date key.
WITH trimmed AS (
    SELECT ordinal,
           trim(COLUMNS(['id', 'title', 'featured_artists', 'language', 'id_album', 'album',
                         'album_name', 'album_type', 'album_release_date', 'track_number',
                         'duration_ms', 'lyrics']), {{white_space}})
    FROM raw_tracks
),
texts AS (
    SELECT ordinal,
           CASE WHEN lower(COLUMNS(* EXCLUDE ordinal)) NOT IN ('', 'na', 'nan', 'n/a', 'null', 'none')
                THEN COLUMNS(* EXCLUDE ordinal) END
    FROM trimmed
)
SELECT texts.*, id_artist, year, month, day, streams_1month, explicit,
       year::BIGINT * 10000 + CASE WHEN month BETWEEN 1 AND 12 THEN month * 100 ELSE 0 END
           + greatest(day, 0) AS date_number,
       CASE WHEN date_number > 19000000 THEN date_number ELSE -1 END AS date_id
FROM texts JOIN raw_tracks USING (ordinal)
