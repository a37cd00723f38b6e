-- Distances and variances are scaled to whole numbers, so that they compare exactly.
WITH links AS (
    SELECT song_id, artist_id, date_id, stream_1month::HUGEINT AS s
    FROM {{existing_links}}
    WHERE artist_role = 'Primary'
),
measured AS (
    SELECT *,
           count(*) OVER artist AS n,
           count(*) OVER artist * s - sum(s) OVER artist AS distance,
           count(*) OVER artist * sum(s * s) OVER artist - sum(s) OVER artist * sum(s) OVER artist
               AS spread,
           date_id = min(date_id) OVER artist AS is_first
    FROM links
    WINDOW artist AS (PARTITION BY artist_id)
),
judged AS (
    SELECT *,
           distance * distance * (n - 1) > n * spread AS is_far,
           count(*) FILTER (is_first) OVER () - 1 AS other_firsts,
           sum(s) FILTER (is_first) OVER () - s AS their_streams
    FROM measured
)
SELECT song_id, artist_id, date_id, s,
       (CASE WHEN n = 1 THEN s * other_firsts > their_streams ELSE is_far AND distance > 0 END)::INTEGER
           AS is_trending,
       (is_far AND distance < 0)::INTEGER AS is_flopping
FROM judged
