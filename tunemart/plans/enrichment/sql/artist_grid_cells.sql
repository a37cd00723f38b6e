SELECT cell, count(*) AS n_rows,
       count(DISTINCT nullif(trim(id_author, {{white_space}}), '')) AS n_artists,
       avg(point.latitude) AS mean_latitude, avg(point.longitude) AS mean_longitude
FROM raw_artists JOIN {{artist_points}} point USING (ordinal)
WHERE cell IS NOT NULL
GROUP BY cell
