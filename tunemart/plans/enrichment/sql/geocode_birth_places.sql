WITH stated AS (
    SELECT ordinal, coalesce(replacement, birth_place) AS place
    FROM {{tidy_artists}}
    LEFT JOIN curation_rules ON kind = 'city_alias' AND subject = lower(birth_place)
    WHERE birth_place IS NOT NULL
),
candidates AS (
    SELECT * FROM stated LEFT JOIN gazetteer ON lower(trim(name, {{white_space}})) = lower(place)
    QUALIFY row_number() OVER (PARTITION BY ordinal ORDER BY search_rank, place_id) <= 5
),
chosen AS (
    SELECT *, coalesce(county, province, country) AS its_province,
           coalesce(state, region, country) AS its_region
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY ordinal ORDER BY country_code IS DISTINCT FROM 'it', search_rank, place_id) = 1
)
SELECT ordinal, place, place_id,
       coalesce(provinces.replacement, its_province) AS birth_province,
       coalesce(regions.replacement, its_region) AS birth_region,
       country AS birth_country, latitude AS birth_latitude, longitude AS birth_longitude
FROM chosen
LEFT JOIN curation_rules provinces
       ON provinces.kind = 'province_alias'
      AND provinces.subject = lower(trim(its_province, {{white_space}}))
LEFT JOIN curation_rules regions
       ON regions.kind = 'region_alias' AND regions.subject = lower(trim(its_region, {{white_space}}))
