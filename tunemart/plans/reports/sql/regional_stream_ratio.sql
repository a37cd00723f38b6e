WITH cells AS (
    SELECT melody_cat, region, sum(streams) AS own,
           sum(sum(streams)) OVER (PARTITION BY melody_cat) AS total
    FROM {{streams_by_birth_region}}
    GROUP BY melody_cat, region
)
SELECT melody_cat, region,
       own::BIGINT AS regional_streams,
       total::BIGINT AS total_cat_streams,
       (total - own)::BIGINT AS other_regions_streams,
       coalesce((20000 * own + total - own) // nullif(2 * (total - own), 0), 0) / 100
           AS stream_ratio_percentage
FROM cells
WHERE region IS NOT NULL
