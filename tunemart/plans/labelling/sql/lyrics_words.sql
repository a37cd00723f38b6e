-- Every word of every track that has lyrics, with its place in the text.
SELECT ordinal, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT ordinal, regexp_extract_all(lower(lyrics), '[\pL\pN_]{2,}') AS words
      FROM raw_tracks WHERE length(lyrics) > 10)
