WITH patterns AS (
    SELECT coalesce(string_agg(field, ',' ORDER BY field) FILTER (text IS NULL), '') AS missing_columns,
           (count(*) - count(text))::INTEGER AS n_missing
    FROM {{tidy_artists}} UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE ordinal)))
    GROUP BY ordinal
)
SELECT *, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM raw_artists) AS percent
FROM patterns
GROUP BY missing_columns, n_missing
