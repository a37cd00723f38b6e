WITH songs AS (
    SELECT * FROM {{trend_flags}}
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY artist_id) = 1
)
SELECT lyrics_cat,
       coalesce(explicit = 'yes', false)::INTEGER AS is_explicit,
       count(*) AS total_songs,
       sum(is_trending)::BIGINT AS total_trending,
       sum(is_flopping)::BIGINT AS total_flopping,
       ceil(10000 * sum(is_trending) / count(*)) / 100 AS trending_percentage,
       ceil(10000 * sum(is_flopping) / count(*)) / 100 AS flopping_percentage
FROM songs JOIN song_fact USING (song_id) LEFT JOIN dim_category USING (category_id)
GROUP BY ALL
