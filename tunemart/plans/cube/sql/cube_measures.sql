WITH linked AS (
    SELECT *, row_number() OVER (PARTITION BY song_id) = 1 AS counts_song
    FROM {{described_songs}} LEFT JOIN song_artist USING (song_id)
)
SELECT grouping(year, melody_cat, lyrics_cat, explicit)::INTEGER AS rolled_up,
       year, melody_cat, lyrics_cat, explicit,
       count(DISTINCT song_id) AS songs,
       (sum(stream_1month) FILTER (counts_song))::BIGINT AS streams,
       (sum(duration) FILTER (counts_song))::BIGINT AS duration,
       count(DISTINCT artist_id) AS artists
FROM linked
GROUP BY CUBE (year, melody_cat, lyrics_cat, explicit)
HAVING count(*) > 0
