WITH links AS (
    SELECT DISTINCT song_id, artist_id, name, region, date_id, stream_1month
    FROM {{existing_links}} LEFT JOIN dim_geography ON artist_geo_id = current_geo_id
    WHERE artist_role = 'Primary' AND year >= 2020
),
artists AS (
    SELECT artist_id, name, region, count(*) AS song_count, min(date_id) AS first_date_id,
           avg(stream_1month) AS mean_streams
    FROM links GROUP BY ALL
),
regions AS (
    SELECT region, count(*) AS region_songs, avg(stream_1month) AS region_mean_streams
    FROM links GROUP BY ALL
)
SELECT * FROM artists LEFT JOIN regions USING (region) WHERE song_count <= 3
