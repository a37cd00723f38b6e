SELECT country, region, count(*) AS songs, sum(stream_1month)::BIGINT AS streams
FROM (
    SELECT DISTINCT song_id, stream_1month,
           CASE WHEN artist_geo_id IS NULL THEN 'Unknown' ELSE COLUMNS(['country', 'region']) END
    FROM {{existing_links}} LEFT JOIN dim_geography ON artist_geo_id = current_geo_id
)
GROUP BY ALL
