WITH texts AS (
    SELECT ordinal,
           CASE WHEN lower(trim(lyrics, {{white_space}})) NOT IN ('nan', 'n/a', 'null', 'none')
                THEN lyrics ELSE '' END AS text
    FROM raw_tracks
),
pieces AS (
    SELECT ordinal, regexp_extract_all(text, '[^\s\v\x{85}\pZ]+') AS tokens,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\s\v\x{85}\pZ]')]
               AS lines
    FROM texts
)
SELECT ordinal, len(tokens)::INTEGER AS n_tokens, len(lines)::INTEGER AS n_sentences,
       coalesce(list_sum([length(token) FOR token IN tokens]) / nullif(n_tokens, 0), 0) AS char_per_tok,
       coalesce(n_tokens / nullif(n_sentences, 0), 0) AS avg_token_per_clause
FROM pieces
