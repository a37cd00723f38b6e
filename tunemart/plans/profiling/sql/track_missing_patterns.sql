WITH patterns AS (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '')
               AS missing_columns,
           (count(*) FILTER (is_missing))::INTEGER AS n_missing
    FROM {{track_cells}}
    GROUP BY ordinal
)
SELECT *, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM raw_tracks) AS percent
FROM patterns
GROUP BY missing_columns, n_missing
