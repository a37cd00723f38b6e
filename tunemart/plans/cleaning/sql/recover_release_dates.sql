WITH pieces AS (
    SELECT *,
           CASE WHEN regexp_full_match(album_release_date, '\d{4}((-\d\d?){0,2}|(/\d\d?){1,2})')
                THEN regexp_split_to_array(album_release_date, '[-/]')::INTEGER[] END AS piece
    FROM raw_tracks
),
filled AS (
    SELECT ordinal, coalesce(year, piece[1]) AS year, coalesce(month, piece[2]) AS month,
           coalesce(day, piece[3]) AS day
    FROM pieces
),
checked AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN month END AS known_month,
           CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date
    FROM filled
)
SELECT ordinal, year, month, day,
       coalesce(year::BIGINT * 10000 + coalesce(known_month, 0) * 100 + greatest(day, 0), -1)
           AS full_date,
       monthname(make_date(2000, known_month, 1)) AS month_name,
       year::BIGINT * 100 + known_month AS month_hierarchy,
       (known_month + 2) // 3 AS quarter,
       dayname(date) AS the_day,
       weekofyear(date)::INTEGER AS week_of_year
FROM checked
