WITH audio AS (
    SELECT ordinal, bpm, rolloff, flux, rms, flatness, spectral_complexity, pitch, loudness
    FROM raw_tracks
),
finite AS (
    SELECT ordinal, CASE WHEN isfinite(COLUMNS(* EXCLUDE ordinal)) THEN COLUMNS(* EXCLUDE ordinal) END
    FROM audio
),
filled AS (
    SELECT ordinal, coalesce(COLUMNS(* EXCLUDE ordinal), median(COLUMNS(* EXCLUDE ordinal)) OVER ())
    FROM finite
)
SELECT ordinal,
       CASE WHEN min(COLUMNS(* EXCLUDE ordinal)) OVER () < max(COLUMNS(* EXCLUDE ordinal)) OVER ()
            THEN (COLUMNS(* EXCLUDE ordinal) - avg(COLUMNS(* EXCLUDE ordinal)) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE ordinal)) OVER ()
            ELSE 0 END
FROM filled
