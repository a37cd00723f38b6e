WITH tracks AS (
    SELECT * EXCLUDE (duration_ms, track_number),
           try_cast(trunc(try_cast(regexp_extract(COLUMNS(['duration_ms', 'track_number']),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) AS BIGINT),
           min(ordinal) OVER (PARTITION BY coalesce(id_album, '-1')) AS album_turn,
           min(ordinal) OVER (PARTITION BY album_type, language) AS category_turn,
           min(ordinal) FILTER (lyrics IS NOT NULL) OVER (PARTITION BY lyrics) AS lyrics_turn
    FROM {{loadable_tracks}}
)
SELECT row_number() OVER (ORDER BY ordinal) AS song_id, date_id,
       dense_rank() OVER (ORDER BY album_turn) AS album_id,
       dense_rank() OVER (ORDER BY category_turn) AS category_id,
       CASE WHEN lyrics IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY lyrics_turn NULLS LAST) END
           AS lyrics_id,
       id AS track_id, title, duration_ms AS duration, track_number, streams_1month AS stream_1month,
       CASE WHEN explicit = 1 THEN 'yes' ELSE 'no' END AS explicit
FROM tracks
