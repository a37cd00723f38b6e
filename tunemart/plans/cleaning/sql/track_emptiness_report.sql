SELECT column_name,
       count(*) - count(text) AS n_null,
       count(text) FILTER (is_missing) AS n_nan,
       count(*) FILTER (word = '') AS n_blank,
       count(*) FILTER (word IN ('nan', 'n/a', 'null', 'none')) AS n_null_word,
       n_null + n_nan + n_blank + n_null_word AS n_empty,
       100 * n_empty / count(*) AS percent
FROM (SELECT *, CASE WHEN type = 'VARCHAR' THEN lower(trim(text, {{white_space}})) END AS word
      FROM {{track_cells}})
GROUP BY column_name
HAVING n_empty > 0
