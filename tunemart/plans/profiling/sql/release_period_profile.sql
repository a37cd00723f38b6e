WITH periods AS (
    SELECT 'year' AS period, year AS period_number, year::VARCHAR AS label, streams_1month, popularity
    FROM raw_tracks WHERE year IS NOT NULL
    UNION ALL
    SELECT 'month', month, strftime(make_date(2000, month, 1), '%b'), streams_1month, popularity
    FROM raw_tracks WHERE month BETWEEN 1 AND 12
)
SELECT period, period_number, label, count(*) AS n_tracks,
       coalesce(sum(streams_1month), 0)::BIGINT AS total_streams,
       avg(popularity) FILTER (isfinite(popularity)) AS mean_popularity
FROM periods
GROUP BY ALL
