SELECT artist_id,
       count(*) AS n_songs,
       min(date_id) AS first_date_id,
       avg(s) AS mean_streams,
       stddev_samp(s) AS sample_deviation,
       stddev_pop(s) AS population_deviation,
       sum(is_trending)::BIGINT AS n_trending,
       sum(is_flopping)::BIGINT AS n_flopping,
       100 * sum(is_trending) / count(*) AS trending_percentage,
       sum(is_trending - is_flopping) / count(*) AS trending_factor
FROM {{flagged_links}}
GROUP BY artist_id
