WITH linked AS (
    SELECT *, row_number() OVER (PARTITION BY song_id) = 1 AS counts_song
    FROM {{described_songs}} LEFT JOIN song_artist USING (song_id)
),
spans AS (
    SELECT DISTINCT year AS last_year, unnest(['to_date', 'three_years']) AS span FROM linked
)
SELECT span, last_year AS year, grouping(melody_cat) = 1 AS all_melodies, melody_cat,
       count(DISTINCT song_id) AS songs,
       (sum(stream_1month) FILTER (counts_song))::BIGINT AS streams,
       (sum(duration) FILTER (counts_song))::BIGINT AS duration,
       count(DISTINCT artist_id) AS artists
FROM spans JOIN linked
  ON linked.year <= last_year AND (span = 'to_date' OR linked.year >= last_year - 2)
GROUP BY span, last_year, ROLLUP (melody_cat)
