-- Each raw artist's coordinates as numbers, and their grid cell if they are on the map.
WITH numbers AS (
    SELECT ordinal,
           try_cast(regexp_extract(trim(COLUMNS(['latitude', 'longitude']), {{white_space}}),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM raw_artists
)
SELECT ordinal, CASE WHEN isfinite(COLUMNS(* EXCLUDE ordinal)) THEN COLUMNS(* EXCLUDE ordinal) END,
       CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            THEN floor(latitude * 128)::BIGINT || ':' || floor(longitude * 128)::BIGINT END AS cell
FROM numbers
