-- Songs with their category and calendar attributes.
SELECT *,
       CASE WHEN date_id > 0 THEN (date_id // 10000)::INTEGER END AS year,
       CASE WHEN date_id > 0 AND date_id // 100 % 100 BETWEEN 1 AND 12
            THEN (date_id // 100 % 100)::INTEGER END AS month,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season
FROM song_fact LEFT JOIN dim_category USING (category_id)
