WITH keyed AS (
    SELECT ordinal, streams_1month,
           ordinal::VARCHAR IN (SELECT subject FROM curation_rules WHERE kind = 'drop_row') AS listed,
           coalesce(lower(trim(COLUMNS(['id_artist', 'id', 'title']), {{white_space}})), '')
    FROM raw_tracks
)
SELECT ordinal, 'duplicate' AS reason, first(ordinal) OVER track AS kept_ordinal,
       streams_1month IS DISTINCT FROM first(streams_1month) OVER track AS plays_differ
FROM keyed
WHERE NOT listed
WINDOW track AS (PARTITION BY id_artist, id, title ORDER BY ordinal)
QUALIFY kept_ordinal < ordinal
UNION ALL
SELECT ordinal, 'listed', NULL, NULL FROM keyed WHERE listed
