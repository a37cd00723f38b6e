-- The raw artists that have an id, with their text as the warehouse stores it and their two places.
WITH texts AS (
    SELECT ordinal,
           CASE WHEN lower(COLUMNS(* EXCLUDE ordinal)) NOT IN ('na', 'n/a', 'null')
                THEN COLUMNS(* EXCLUDE ordinal) END
    FROM {{tidy_artists}}
)
SELECT ordinal, id_author, name, gender,
       [city, province, region, country, cell] AS current_place,
       [birth_place, NULL, NULL, NULL, NULL] AS place_of_birth
FROM texts JOIN {{artist_points}} USING (ordinal)
WHERE id_author IS NOT NULL
