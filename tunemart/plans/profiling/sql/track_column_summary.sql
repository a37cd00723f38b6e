SELECT column_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                 WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
       count(*) FILTER (NOT is_missing) AS n_present,
       count(*) AS n_rows,
       count(*) FILTER (is_missing) AS n_missing
FROM {{track_cells}}
GROUP BY ALL
