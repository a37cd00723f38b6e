WITH per_song AS (
    SELECT melody_cat, trunc((2025 - year(birth_date)) / 10)::INTEGER * 10 AS decade, name, song_id,
           max(stream_1month) * CASE WHEN max(n_artists) = 1 THEN 10
               ELSE 8 * bool_or(is_primary)::INTEGER + 2 * bool_or(is_featured)::INTEGER END AS tenths
    FROM {{song_credits}} JOIN dim_category USING (category_id)
    WHERE birth_date IS NOT NULL AND melody_cat <> ''
    GROUP BY ALL
)
SELECT melody_cat, decade || '-' || (decade + 9) AS age_band,
       (row_number() OVER (PARTITION BY melody_cat, decade ORDER BY sum(tenths) DESC, name))::INTEGER
           AS position,
       name, sum(tenths) / 10 AS allocated_streams
FROM per_song
GROUP BY melody_cat, decade, name
QUALIFY position <= 5
