SELECT CASE WHEN grouping(region) = 1 THEN 'all' ELSE 'region' END AS level, region,
       count(*) AS n_artists, count(age) AS n_with_age, avg(age) AS mean_age,
       min(age) AS min_age, max(age) AS max_age, avg(start_year) AS mean_start_year
FROM {{artist_careers}}
GROUP BY ROLLUP (region)
HAVING grouping(region) = 1 OR region IS NOT NULL
