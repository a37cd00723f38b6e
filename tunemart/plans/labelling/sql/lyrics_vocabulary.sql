WITH corpus AS (SELECT count(*) FROM raw_tracks WHERE length(lyrics) > 10)
SELECT term, count(*) AS doc_count, sum(uses)::BIGINT AS term_count,
       ln((1 + (FROM corpus)) / (1 + count(*))) + 1 AS idf
FROM {{lyrics_term_counts}}
GROUP BY term
HAVING count(*) >= 2 AND 10 * count(*) <= 9 * (FROM corpus)
ORDER BY term_count DESC, term
LIMIT 5000
