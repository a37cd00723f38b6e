WITH totals AS (
    SELECT region,
           count(*) FILTER (month IN (6, 7, 8)) AS summer_songs,
           count(*) FILTER (month IN (12, 1, 2)) AS winter_songs,
           coalesce(sum(stream_1month) FILTER (month IN (6, 7, 8)), 0)::BIGINT AS summer_streams,
           coalesce(sum(stream_1month) FILTER (month IN (12, 1, 2)), 0)::BIGINT AS winter_streams
    FROM {{existing_links}} JOIN dim_geography ON artist_geo_id = current_geo_id
    WHERE artist_role = 'Primary' AND region IS NOT NULL AND month IN (6, 7, 8, 12, 1, 2)
    GROUP BY region
)
SELECT *,
       (200 * summer_songs + winter_songs) // nullif(2 * winter_songs, 0) / 100 AS song_score,
       (200 * summer_streams::HUGEINT + winter_streams) // nullif(2 * winter_streams, 0) / 100
           AS stream_score
FROM totals
