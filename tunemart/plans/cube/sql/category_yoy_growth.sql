WITH cells AS (
    SELECT melody_cat, year, sum(stream_1month)::BIGINT AS streams,
           dense_rank() OVER (ORDER BY year NULLS FIRST) AS step
    FROM {{described_songs}}
    GROUP BY melody_cat, year
)
SELECT cell.melody_cat, cell.year, cell.streams, earlier.streams AS previous_streams,
       CASE WHEN cell.streams <> 0 AND earlier.streams <> 0
            THEN (cell.streams - earlier.streams) / earlier.streams ELSE 0 END AS growth
FROM cells cell
LEFT JOIN cells earlier
       ON earlier.step = cell.step - 1 AND earlier.melody_cat IS NOT DISTINCT FROM cell.melody_cat
