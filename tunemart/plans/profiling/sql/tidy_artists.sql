-- The raw artists, trimmed, with null for blanks, none and nan.
SELECT ordinal,
       CASE WHEN lower(COLUMNS(* EXCLUDE ordinal)) NOT IN ('', 'none', 'nan')
            THEN COLUMNS(* EXCLUDE ordinal) END
FROM (SELECT ordinal, trim(COLUMNS(* EXCLUDE ordinal), {{white_space}}) FROM raw_artists)
