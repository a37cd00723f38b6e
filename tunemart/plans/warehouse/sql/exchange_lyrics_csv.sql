SELECT ordinal,
       CASE WHEN lower(trim(COLUMNS(['title', 'featured_artists', 'lyrics']), {{white_space}}))
                 NOT IN ('', 'null')
            THEN regexp_replace(COLUMNS(['title', 'featured_artists', 'lyrics']), '\r\n?', chr(10), 'g')
       END
FROM raw_tracks
