-- The numbers that tracks hold as text, as doubles; null where unreadable.
WITH texts AS (
    SELECT ordinal,
           trim(COLUMNS(['duration_ms', 'disc_number', 'track_number', 'swear_it', 'swear_en']),
                {{white_space}})
    FROM raw_tracks
),
dotted AS (
    SELECT ordinal,
           CASE WHEN contains(COLUMNS(* EXCLUDE ordinal), ',')
                THEN replace(replace(COLUMNS(* EXCLUDE ordinal), '.', ''), ',', '.')
                ELSE COLUMNS(* EXCLUDE ordinal) END
    FROM texts
),
numbers AS (
    SELECT ordinal,
           try_cast(regexp_extract(COLUMNS(* EXCLUDE ordinal),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM dotted
)
SELECT ordinal, CASE WHEN isfinite(COLUMNS(* EXCLUDE ordinal)) THEN COLUMNS(* EXCLUDE ordinal) END
FROM numbers
