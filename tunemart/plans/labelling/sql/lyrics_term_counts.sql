-- How often each word and each pair of neighbouring words occurs in a track, stop words removed.
WITH kept AS (
    SELECT ordinal, word, word || ' ' || lead(word) OVER (PARTITION BY ordinal ORDER BY place) AS pair
    FROM {{lyrics_words}}
    WHERE word NOT IN (SELECT subject FROM curation_rules WHERE kind = 'stop_word')
)
SELECT ordinal, term, count(*) AS uses
FROM (SELECT ordinal, unnest([word, pair]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY ALL
