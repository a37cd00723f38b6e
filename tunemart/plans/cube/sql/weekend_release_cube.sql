WITH dated AS (
    SELECT *, try(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS released
    FROM song_fact JOIN dim_category USING (category_id)
    WHERE date_id > 0 AND melody_cat <> ''
),
weekend AS (
    SELECT *, isodow(released)::INTEGER AS day_number,
           ['Winter', 'Spring', 'Summer', 'Autumn'][month(released) % 12 // 3 + 1]
               || ' ' || year(released) AS season_year
    FROM dated
    WHERE isodow(released) >= 5
),
songs_and_links AS (
    SELECT season_year, day_number, song_id, stream_1month, duration FROM weekend
    UNION ALL BY NAME
    SELECT season_year, day_number, artist_id FROM weekend JOIN song_artist USING (song_id)
)
SELECT grouping(season_year, day_number)::INTEGER AS rolled_up, season_year, day_number,
       count(song_id) AS songs, sum(stream_1month)::BIGINT AS streams,
       sum(duration)::BIGINT AS duration, count(DISTINCT artist_id) AS artists
FROM songs_and_links
GROUP BY CUBE (season_year, day_number)
HAVING count(*) > 0
