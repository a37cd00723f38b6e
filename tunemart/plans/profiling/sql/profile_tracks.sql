WITH gaps AS (SELECT * FROM {{track_column_summary}} WHERE n_missing > 0),
marked AS (
    SELECT coalesce(explicit, 0) <> 0 AS is_explicit,
           count(*) OVER (PARTITION BY id) > 1 AS shares_id,
           count(*) OVER (PARTITION BY id_artist, id, title) > 1 AS shares_key
    FROM raw_tracks
),
overall AS (
    SELECT count(*) AS "rows",
           count(*) FILTER (is_explicit) AS explicit,
           count(*) FILTER (NOT is_explicit) AS not_explicit,
           coalesce(explicit / nullif(not_explicit, 0), 'infinity') AS explicit_ratio,
           count(*) FILTER (shares_id) AS duplicate_id_rows,
           count(*) FILTER (shares_key) AS duplicate_key_rows
    FROM marked
)
SELECT metric, 'all' AS item, value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM overall) ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'missing_count', column_name, n_missing FROM gaps
UNION ALL SELECT 'missing_percent', column_name, 100 * n_missing / n_rows FROM gaps
