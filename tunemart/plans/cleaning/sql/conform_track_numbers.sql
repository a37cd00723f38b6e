SELECT ordinal,
       coalesce(numbers.duration_ms, median(numbers.duration_ms) OVER ()) AS duration_ms,
       numbers.duration_ms IS NULL AS duration_missing,
       try_cast(trunc(COLUMNS(['disc_number', 'track_number', 'swear_it', 'swear_en'])) AS BIGINT)
FROM {{parsed_track_numbers}} numbers
