-- Links whose song and artist exist, with the columns of both and the release year and month.
SELECT *,
       CASE WHEN date_id > 0 THEN (date_id // 10000)::INTEGER END AS year,
       CASE WHEN date_id > 0 AND date_id // 100 % 100 BETWEEN 1 AND 12
            THEN (date_id // 100 % 100)::INTEGER END AS month
FROM song_artist JOIN song_fact USING (song_id) JOIN dim_artist USING (artist_id)
