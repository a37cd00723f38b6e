WITH cells AS (
    SELECT * FROM {{tidy_artists}} UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE ordinal)))
),
gaps AS (SELECT field, count(*) AS n, count(*) - count(text) AS missing FROM cells GROUP BY ALL),
counts AS (SELECT field, text, count(*) AS n FROM cells GROUP BY ALL),
careers AS {{artist_careers}}
SELECT 'missing_count' AS metric, field AS item, missing::DOUBLE AS value FROM gaps
UNION ALL SELECT 'missing_percent', field, (20000 * missing + n) // (2 * n) / 100 FROM gaps
UNION ALL SELECT * FROM counts
          WHERE field = 'gender' OR (field IN ('region', 'country', 'nationality') AND text IS NOT NULL)
UNION ALL (SELECT * FROM counts WHERE field = 'birth_place' AND text IS NOT NULL
           ORDER BY n DESC, text LIMIT 20)
UNION ALL SELECT 'rows', 'all', count(*) FROM careers
UNION ALL SELECT 'mean_age', 'all', avg(age) FROM careers
UNION ALL SELECT 'full_timeline', 'all', count(age + start_year) FROM careers
