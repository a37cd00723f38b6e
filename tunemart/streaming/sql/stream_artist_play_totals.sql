WITH latest AS (
    SELECT *
    FROM (SELECT upper(trim(COLUMNS(['id', 'id_artist']), {{white_space}})),
                 streams_1month, exported_at, ordinal
          FROM raw_tracks)
    WHERE streams_1month IS NOT NULL
      AND COLUMNS(['id', 'id_artist']) NOT IN ('', 'NA', 'NAN', 'N/A', 'NULL', 'NONE')
    QUALIFY row_number() OVER (
        PARTITION BY id_artist, id ORDER BY exported_at DESC NULLS LAST, ordinal DESC) = 1
)
SELECT id_artist, count(*) AS n_tracks, sum(streams_1month)::BIGINT AS total_streams,
       max(streams_1month) AS top_streams
FROM latest
GROUP BY id_artist
