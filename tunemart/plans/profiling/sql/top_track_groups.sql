WITH groups AS (
    SELECT group_column, group_value,
           coalesce(sum(streams_1month), 0)::DOUBLE AS total_streams,
           avg(popularity) FILTER (isfinite(popularity)) AS mean_popularity
    FROM (UNPIVOT raw_tracks ON id_album, primary_artist, language
          INTO NAME group_column VALUE group_value)
    GROUP BY ALL
)
SELECT group_column, measure,
       (row_number() OVER (PARTITION BY group_column, measure ORDER BY value DESC, group_value))::INTEGER
           AS position,
       group_value, value
FROM (UNPIVOT groups ON total_streams, mean_popularity INTO NAME measure VALUE value)
QUALIFY position <= 30
