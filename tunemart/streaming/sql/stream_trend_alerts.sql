WITH baselines AS (
    SELECT id_author, avg(s) AS baseline_mean, stddev_samp(s) AS baseline_deviation,
           count(*) AS n, sum(s) AS total, count(*) * sum(s * s) - sum(s) * sum(s) AS spread
    FROM (SELECT DISTINCT id_author, song_id, stream_1month::HUGEINT AS s
          FROM {{existing_links}} WHERE artist_role = 'Primary')
    GROUP BY id_author
)
SELECT ordinal, id_artist, streams_1month,
       CASE WHEN n * streams_1month > total THEN 'trending' ELSE 'flopping' END AS alert,
       baseline_mean, baseline_deviation
FROM raw_tracks JOIN baselines ON id_author = id_artist
WHERE (n * streams_1month - total) * (n * streams_1month - total) * (n - 1) > n * spread
