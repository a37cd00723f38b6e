-- Every finite number in the raw tracks, with its column's name as feature.
SELECT * FROM (
    UNPIVOT (SELECT ordinal,
                    COLUMNS(['year', 'month', 'day', 'popularity', 'streams_1month', 'bpm', 'rolloff',
                             'flux', 'rms', 'flatness', 'spectral_complexity', 'pitch',
                             'loudness'])::DOUBLE
             FROM raw_tracks)
    ON COLUMNS(* EXCLUDE ordinal) INTO NAME feature VALUE number
)
WHERE isfinite(number)
