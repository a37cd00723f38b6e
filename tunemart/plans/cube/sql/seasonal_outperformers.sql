WITH songs AS {{described_songs}},
cells AS (
    SELECT year, season, melody_cat, sum(stream_1month)::BIGINT AS streams
    FROM songs WHERE season IS NOT NULL GROUP BY ALL
),
means AS (SELECT year, season, avg(streams) AS mean FROM cells GROUP BY ALL),
years AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS year_before
    FROM songs WHERE year IS NOT NULL GROUP BY year
)
SELECT cells.*, means.mean AS season_mean, earlier.mean AS previous_mean,
       coalesce((streams - earlier.mean) / nullif(earlier.mean, 0), 0) AS growth
FROM cells
JOIN means USING (year, season)
JOIN years USING (year)
LEFT JOIN means earlier ON earlier.year = year_before AND earlier.season = cells.season
WHERE streams > coalesce(earlier.mean, 0)
