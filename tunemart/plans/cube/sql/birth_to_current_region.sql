WITH moves AS (
    SELECT CASE WHEN born.artist_geo_id IS NULL THEN 'Unknown' ELSE born.region END AS birth_region,
           CASE WHEN home.artist_geo_id IS NULL THEN 'Unknown' ELSE home.region END AS current_region,
           artist_id, {'id': song_id, 'streams': stream_1month} AS song
    FROM {{existing_links}}
    LEFT JOIN dim_geography born ON born.artist_geo_id = birth_geo_id
    LEFT JOIN dim_geography home ON home.artist_geo_id = current_geo_id
    WHERE artist_role = 'Primary'
)
SELECT birth_region, current_region,
       count(DISTINCT artist_id) AS artists,
       count(DISTINCT song) AS songs,
       list_sum([s.streams FOR s IN list(DISTINCT song)])::BIGINT AS streams
FROM moves
GROUP BY birth_region, current_region
