WITH numbers AS {{track_numbers}},
features AS (
    SELECT unnest(['year', 'month', 'day', 'popularity', 'streams_1month', 'bpm', 'rolloff', 'flux',
                   'rms', 'flatness', 'spectral_complexity', 'pitch', 'loudness']) AS feature
),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n_rows,
           CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number)
                THEN corr(a.number, b.number) END AS r
    FROM numbers a JOIN numbers b USING (ordinal)
    GROUP BY ALL
)
SELECT a.feature AS column_a, b.feature AS column_b, coalesce(n_rows, 0) AS n_rows, r
FROM features a
JOIN features b ON a.feature < b.feature
LEFT JOIN measured ON column_a = a.feature AND column_b = b.feature
