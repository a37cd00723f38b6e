WITH births AS {{geocode_birth_places}},
at_home AS (SELECT * FROM births WHERE lower(trim(birth_country, {{white_space}})) = 'italia'),
settled AS (
    SELECT ordinal,
           coalesce(found.city, place) AS city,
           coalesce(found.province, birth_province) AS province,
           coalesce(found.region, birth_region) AS region,
           coalesce(found.country, birth_country) AS country,
           CASE WHEN tidy.latitude IS NULL THEN birth_latitude ELSE point.latitude END AS latitude,
           CASE WHEN tidy.longitude IS NULL THEN birth_longitude ELSE point.longitude END AS longitude
    FROM {{reverse_geocode_artists}} found
    JOIN {{tidy_artists}} tidy USING (ordinal)
    JOIN {{artist_points}} point USING (ordinal)
    LEFT JOIN at_home USING (ordinal)
)
SELECT settled.*,
       CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            THEN floor(latitude * 128)::BIGINT || ':' || floor(longitude * 128)::BIGINT END AS cell,
       birth_province, birth_region, birth_country,
       CASE WHEN abs(birth_latitude) <= 90 AND abs(birth_longitude) <= 180
            THEN floor(birth_latitude * 128)::BIGINT || ':' || floor(birth_longitude * 128)::BIGINT
       END AS birth_cell,
       active_start, is_group, nationality
FROM settled JOIN {{infer_artist_attributes}} USING (ordinal) LEFT JOIN births USING (ordinal)
