WITH enriched AS (
    SELECT facts.*, id_author, gender, city, province, region,
           point.latitude::VARCHAR AS latitude, point.longitude::VARCHAR AS longitude
    FROM {{enrich_artists}} facts
    JOIN raw_artists USING (ordinal)
    JOIN {{artist_points}} point USING (ordinal)
),
cleaned AS (WITH raw_artists AS (SELECT * FROM enriched) SELECT * FROM {{clean_artists}})
SELECT ordinal, birth_date, birth_place, birth_region, birth_country, cleaned.city, cleaned.region,
       cleaned.country, cell, cleaned.active_start, is_group, cleaned.nationality
FROM enriched JOIN cleaned USING (ordinal)
