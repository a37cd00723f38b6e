WITH records AS (
    SELECT 'dim_geography' AS table_name, 1 AS load_order, to_json(t) AS record FROM dim_geography t
    UNION ALL SELECT 'dim_artist', 2, to_json(t) FROM dim_artist t
    UNION ALL SELECT 'dim_album', 3, to_json(t) FROM dim_album t
    UNION ALL SELECT 'dim_category', 4, to_json(t) FROM dim_category t
    UNION ALL SELECT 'song_fact', 5, to_json(t) FROM song_fact t
    UNION ALL SELECT 'song_artist', 6, to_json(t) FROM song_artist t
)
SELECT table_name, column_name, load_order, count(*) AS n_rows,
       count(*) FILTER (lower(trim(coalesce(record ->> column_name, ''), {{white_space}}))
                        IN ('', 'null')) AS n_nulls
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
GROUP BY ALL
