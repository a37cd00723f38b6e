WITH links AS {{streams_by_birth_region}},
cells AS (
    SELECT 'melody' AS category_kind, melody_cat AS category, region, sum(streams) AS own
    FROM links GROUP BY ALL
    UNION ALL
    SELECT 'lyrics', lyrics_cat, region, sum(streams) FROM links GROUP BY ALL
),
running AS (
    SELECT cell.*,
           sum(peer.own) FILTER (peer.region IS NULL OR peer.region <= cell.region) AS so_far,
           sum(peer.own) AS total
    FROM cells cell
    JOIN cells peer
      ON peer.category_kind = cell.category_kind AND peer.category IS NOT DISTINCT FROM cell.category
    WHERE cell.region IS NOT NULL
    GROUP BY ALL
)
SELECT category_kind, category, region,
       own::BIGINT AS regional_streams,
       so_far::BIGINT AS cumulative_streams,
       coalesce((20000 * so_far + total - own) // nullif(2 * (total - own), 0), 0) / 100
           AS ratio_percentage
FROM running
