WITH winners AS (
    SELECT upper(trim(id, {{white_space}})) AS track_key, ordinal, streams_1month
    FROM raw_tracks
    WHERE streams_1month IS NOT NULL AND track_key NOT IN ('', 'NA', 'NAN', 'N/A', 'NULL', 'NONE')
    QUALIFY row_number() OVER (
        PARTITION BY track_key ORDER BY exported_at DESC NULLS LAST, ordinal DESC) = 1
),
songs AS (SELECT *, upper(trim(track_id, {{white_space}})) AS track_key FROM song_fact)
SELECT song_id, track_id, coalesce(streams_1month, songs.stream_1month) AS stream_1month,
       CASE WHEN streams_1month <> songs.stream_1month THEN 'updated' ELSE 'unchanged' END AS action
FROM songs LEFT JOIN winners USING (track_key)
UNION ALL
SELECT (SELECT coalesce(max(song_id), 0) FROM song_fact) + row_number() OVER (ORDER BY ordinal),
       track_key, streams_1month, 'inserted'
FROM winners ANTI JOIN songs USING (track_key)
