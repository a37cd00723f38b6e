WITH artists AS {{tidy_artists}},
nearest AS (
    SELECT ordinal, place.*,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(place.latitude - point.latitude) / 2) ^ 2
               + cos(radians(point.latitude)) * cos(radians(place.latitude))
                 * sin(radians(place.longitude - point.longitude) / 2) ^ 2))) AS km
    FROM artists
    JOIN {{artist_points}} point USING (ordinal)
    JOIN gazetteer place ON place.latitude BETWEEN point.latitude - 0.25 AND point.latitude + 0.25
    WHERE cell IS NOT NULL AND km <= 25
      AND artists.city || artists.province || artists.region || artists.country IS NULL
    QUALIFY row_number() OVER (PARTITION BY ordinal ORDER BY km, place_id) = 1
)
SELECT ordinal, place_id,
       coalesce(artists.city, nearest.city, town, village) AS city,
       coalesce(artists.province, county, nearest.province, state_district) AS province,
       coalesce(artists.region, state, nearest.region) AS region,
       coalesce(artists.country, nearest.country) AS country
FROM artists LEFT JOIN nearest USING (ordinal)
