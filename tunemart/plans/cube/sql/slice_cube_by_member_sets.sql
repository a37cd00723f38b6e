WITH links AS (
    SELECT song_id, artist_id, stream_1month, duration,
           CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, date_id % 100)) END
               AS released,
           CASE WHEN month IN (6, 7, 8) THEN 'Summer ' ELSE 'Winter ' END || year AS season_year,
           monthname(make_date(2000, month, 1)) || ' ' || year AS month_year,
           dayname(released) AS weekday,
           (2025 - year(birth_date))::VARCHAR AS age,
           home.h3 AS current_cell,
           CASE WHEN origin.artist_geo_id IS NULL THEN 'Unknown' ELSE origin.h3 END AS birth_cell
    FROM {{existing_links}}
    JOIN dim_geography home ON home.artist_geo_id = current_geo_id
    LEFT JOIN dim_geography origin ON origin.artist_geo_id = birth_geo_id
    WHERE artist_role = 'Primary' AND month IN (12, 1, 2, 6, 7, 8)
      AND home.country NOT IN ('', 'Unknown')
),
members AS (
    SELECT *, CASE WHEN attribute = 'weekday' THEN isodow(released)::INTEGER END AS day_number,
           row_number() OVER (PARTITION BY attribute, member, song_id) = 1 AS is_first
    FROM links UNPIVOT INCLUDE NULLS (
        member FOR attribute IN (season_year, month_year, weekday, age, current_cell, birth_cell))
)
SELECT attribute, member, day_number, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists, sum(stream_1month) FILTER (is_first)::BIGINT AS streams,
       sum(duration) FILTER (is_first)::BIGINT AS duration
FROM members
GROUP BY ALL
