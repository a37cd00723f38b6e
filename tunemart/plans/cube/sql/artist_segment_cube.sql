WITH links AS (
    SELECT *, trunc((2025 - year(birth_date)) / 10)::INTEGER * 10 AS decade,
           unnest([0, 1, 2, 4, 5, 6]) AS rolled_up
    FROM {{existing_links}}
    LEFT JOIN dim_category USING (category_id)
    LEFT JOIN dim_geography ON artist_geo_id = current_geo_id
),
members AS (
    SELECT rolled_up,
           CASE WHEN rolled_up & 4 = 0 THEN melody_cat END AS melody_cat,
           CASE WHEN rolled_up & 2 = 0 THEN decade || '-' || (decade + 9) END AS age_band,
           CASE WHEN rolled_up & 1 = 1 THEN NULL WHEN artist_geo_id IS NULL THEN 'Unknown'
                ELSE country END AS current_country,
           song_id, stream_1month, duration
    FROM links
    UNION SELECT 3, melody_cat, NULL, NULL, song_id, stream_1month, duration FROM {{described_songs}}
    UNION SELECT 7, NULL, NULL, NULL, song_id, stream_1month, duration FROM song_fact
)
SELECT rolled_up, melody_cat, age_band, current_country,
       count(*) AS songs, sum(stream_1month)::BIGINT AS streams, sum(duration)::BIGINT AS duration
FROM members
GROUP BY ALL
