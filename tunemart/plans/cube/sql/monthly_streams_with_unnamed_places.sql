WITH placed AS (
    SELECT monthname(make_date(2000, month, 1)) AS month_name, *
    FROM {{existing_links}} JOIN dim_geography ON artist_geo_id = current_geo_id
    WHERE artist_role = 'Primary' AND month IS NOT NULL
),
members AS (
    SELECT month_name, 'region' AS level, country, region, song_id, stream_1month
    FROM placed WHERE region IS DISTINCT FROM 'Unknown'
    UNION
    SELECT month_name, 'country', country, NULL, song_id, stream_1month
    FROM placed WHERE country IS DISTINCT FROM 'Unknown'
)
SELECT month_name, level, country, region, sum(stream_1month)::BIGINT AS streams
FROM members
GROUP BY ALL
