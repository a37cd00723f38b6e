WITH measures AS (
    SELECT album_id, count(*) AS songs, sum(stream_1month)::BIGINT AS streams,
           sum(duration)::BIGINT AS duration
    FROM song_fact GROUP BY ALL
),
credits AS (
    SELECT album_id, count(DISTINCT artist_id) AS artists
    FROM song_fact LEFT JOIN song_artist USING (song_id) GROUP BY ALL
)
SELECT album_id, id_album, album_name, songs, streams, duration, artists
FROM measures JOIN credits USING (album_id) LEFT JOIN dim_album USING (album_id)
