SELECT word, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_words,
       word IN (SELECT subject FROM curation_rules WHERE kind = 'stop_word') AS is_stop_word
FROM {{lyrics_words}}
GROUP BY word
QUALIFY 1000 * occurrences >= total_words
