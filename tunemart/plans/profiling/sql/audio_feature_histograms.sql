WITH numbers AS (
    SELECT * FROM {{track_numbers}}
    WHERE feature NOT IN ('year', 'month', 'day', 'popularity', 'streams_1month')
),
ranges AS (
    SELECT feature, avg(number) AS mean, median(number) AS median,
           min(number) - CASE WHEN min(number) = max(number) THEN 0.5 ELSE 0 END AS lo,
           max(number) + CASE WHEN min(number) = max(number) THEN 0.5 ELSE 0 END AS hi
    FROM numbers GROUP BY feature
),
counts AS (
    SELECT feature, least(floor((number - lo) / (hi - lo) * 30), 29) AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin::INTEGER AS bin, lo + bin * (hi - lo) / 30 AS bin_start,
       coalesce(n, 0) AS n_tracks, mean, median
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
