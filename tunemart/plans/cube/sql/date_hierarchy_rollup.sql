SELECT (4 - bit_count(grouping(year, season, month, date_id)))::INTEGER AS depth,
       year, season, month, date_id,
       count(*) AS songs, sum(stream_1month)::BIGINT AS streams, sum(duration)::BIGINT AS duration
FROM {{described_songs}}
GROUP BY ROLLUP (year, season, month, date_id)
HAVING count(*) > 0
