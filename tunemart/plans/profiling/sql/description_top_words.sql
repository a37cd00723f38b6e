SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS position, word,
       count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(description), '[\pL\pN_]{2,}')) AS word
      FROM {{tidy_artists}})
GROUP BY word
QUALIFY position <= 20
