WITH places AS (
    SELECT artist_geo_id, [city, province, region, country, cell] AS place
    FROM {{build_geography_dim}}
),
everyone AS (
    SELECT ordinal AS turn, false AS is_stub, id_author, name,
           CASE upper(gender) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE gender END AS gender,
           home.artist_geo_id AS current_geo_id, born.artist_geo_id AS birth_geo_id
    FROM {{listed_artists}}
    LEFT JOIN places home ON home.place IS NOT DISTINCT FROM current_place
    LEFT JOIN places born ON born.place IS NOT DISTINCT FROM place_of_birth
    UNION ALL
    SELECT stub_number, true, 'GUEST-' || sha256(lower(name))[:32], name, NULL, NULL, NULL
    FROM {{discover_featured_artists}}
)
SELECT row_number() OVER (ORDER BY is_stub, turn) AS artist_id, * EXCLUDE turn FROM everyone
