WITH earnings AS (
    SELECT year, artist_id, name,
           (sum(stream_1month) FILTER (n_artists = 1))::BIGINT AS solo_streams,
           sum(stream_1month) FILTER (n_artists > 1 AND is_primary) * 8 / 10 AS primary_streams,
           sum(stream_1month) FILTER (n_artists > 1 AND is_featured) * 2 / 10 AS featured_streams
    FROM {{song_credits}}
    GROUP BY ALL
),
years AS (SELECT year, sum(stream_1month)::BIGINT AS year_streams FROM {{described_songs}} GROUP BY ALL)
SELECT earnings.*,
       coalesce(solo_streams, 0) + coalesce(primary_streams, 0) + coalesce(featured_streams, 0)
           AS allocated_streams,
       year_streams,
       coalesce(allocated_streams / nullif(year_streams, 0), 0) AS share_of_year
FROM earnings JOIN years USING (year)
