WITH members AS (
    SELECT DISTINCT rolled_up::INTEGER AS rolled_up,
           CASE WHEN rolled_up & 4 = 0 THEN artist_role END AS artist_role,
           CASE WHEN rolled_up & 2 = 0 THEN gender END AS gender,
           CASE WHEN rolled_up & 1 = 0 THEN is_group END AS is_group,
           song_id, stream_1month, duration
    FROM (SELECT *, unnest(range(7)) AS rolled_up FROM {{existing_links}})
    UNION ALL
    SELECT 7, NULL, NULL, NULL, song_id, stream_1month, duration FROM song_fact
)
SELECT rolled_up, artist_role, gender, is_group,
       count(*) AS songs, sum(stream_1month)::BIGINT AS streams, sum(duration)::BIGINT AS duration
FROM members
GROUP BY ALL
