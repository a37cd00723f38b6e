WITH counts AS (
    SELECT guest.artist_id, name,
           count(*) AS n_songs,
           sum(is_trending)::BIGINT AS n_trending,
           sum(is_flopping)::BIGINT AS n_flopping
    FROM {{existing_links}} guest JOIN {{trend_flags}} flags USING (song_id)
    WHERE artist_role = 'Featured'
    GROUP BY ALL
)
SELECT *,
       (20000 * n_trending + n_songs) // (2 * n_songs) / 100 AS trending_percentage,
       sign(n_trending * n_songs - n_flopping)
           * ((200 * abs(n_trending * n_songs - n_flopping) + n_songs * n_songs)
              // (2 * n_songs * n_songs)) / 100 AS trending_factor,
       sign(n_trending - n_flopping)
           * ((200 * abs(n_trending - n_flopping) + n_songs) // (2 * n_songs)) / 100 AS net_factor
FROM counts
