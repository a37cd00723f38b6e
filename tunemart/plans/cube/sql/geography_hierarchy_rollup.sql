WITH placed AS (
    SELECT geo_role, song_id, artist_id, stream_1month, artist_geo_id,
           CASE WHEN artist_geo_id IS NULL THEN 'Unknown'
                ELSE COLUMNS(['country', 'region', 'province', 'city']) END,
           unnest([1, 2, 3, 4, 5]) AS depth
    FROM (SELECT *, unnest(['birth', 'current']) AS geo_role,
                 unnest([birth_geo_id, current_geo_id]) AS place
          FROM {{existing_links}})
    LEFT JOIN dim_geography ON artist_geo_id = place
),
members AS (
    SELECT geo_role, depth, country,
           CASE WHEN depth >= 2 THEN region END AS region,
           CASE WHEN depth >= 3 THEN province END AS province,
           CASE WHEN depth >= 4 THEN city END AS city,
           CASE WHEN depth >= 5 THEN artist_geo_id END AS artist_geo_id,
           artist_id, {'id': song_id, 'streams': stream_1month} AS song
    FROM placed
)
SELECT * EXCLUDE (artist_id, song),
       count(DISTINCT song) AS songs,
       count(DISTINCT artist_id) AS artists,
       list_sum([s.streams FOR s IN list(DISTINCT song)])::BIGINT AS streams
FROM members
GROUP BY geo_role, depth, country, region, province, city, artist_geo_id
