SELECT ordinal, term, uses * idf / sqrt(sum((uses * idf) ^ 2) OVER (PARTITION BY ordinal)) AS weight
FROM {{lyrics_term_counts}} JOIN {{lyrics_vocabulary}} USING (term)
