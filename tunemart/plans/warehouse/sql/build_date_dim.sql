WITH dates AS (
    SELECT date_id, year, CASE WHEN month BETWEEN 1 AND 12 THEN month END AS month,
           CASE WHEN year <= 9999 THEN try(make_date(year, month, day)) END AS date
    FROM {{loadable_tracks}}
    WHERE date_id <> -1
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY ordinal) = 1
    UNION ALL
    SELECT -1, NULL, NULL, NULL
)
SELECT date_id, year, month, (month + 2) // 3 AS quarter,
       monthname(make_date(2000, month, 1)) AS month_name,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
       season || ' ' || year AS season_year, month_name || ' ' || year AS month_year,
       dayname(date) AS the_day, isodow(date)::INTEGER AS day_number,
       weekofyear(date)::INTEGER AS week_of_year
FROM dates
