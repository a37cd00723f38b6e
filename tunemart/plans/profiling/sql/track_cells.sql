-- Every cell of the raw tracks as text, with its column's name and type.
SELECT ordinal, column_name, cell.text AS text, cell.type AS type,
       cell.text IS NULL OR (cell.type = 'DOUBLE' AND cell.text IN ('nan', '-nan')) AS is_missing
FROM (
    UNPIVOT (SELECT ordinal AS row_key, {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))}
             FROM raw_tracks)
    ON COLUMNS(* EXCLUDE row_key) INTO NAME column_name VALUE cell
) cells(ordinal, column_name, cell)
