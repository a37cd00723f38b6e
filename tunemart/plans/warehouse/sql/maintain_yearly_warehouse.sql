WITH winners AS (
    SELECT upper(trim(id, {{white_space}})) AS track_key,
           year::BIGINT * 10000 + month::BIGINT * 100 + day AS delivered_date
    FROM raw_tracks
    WHERE year BETWEEN 1900 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL
      AND track_key NOT IN ('', 'NA', 'NAN', 'N/A', 'NULL', 'NONE')
    QUALIFY row_number() OVER (
        PARTITION BY track_key ORDER BY exported_at DESC NULLS LAST, ordinal DESC) = 1
),
songs AS (
    SELECT song_id, if(date_id > 0, date_id, coalesce(delivered_date, date_id)) AS date_id
    FROM song_fact LEFT JOIN winners ON upper(trim(track_id, {{white_space}})) = track_key
)
SELECT song_id, date_id, (CASE WHEN date_id > 0 THEN date_id // 10000 END)::INTEGER AS year,
       count(song_artist.song_id) AS n_links
FROM songs LEFT JOIN song_artist USING (song_id)
GROUP BY song_id, date_id
