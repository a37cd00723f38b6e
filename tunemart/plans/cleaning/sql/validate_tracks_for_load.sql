WITH checks AS (
    SELECT ordinal,
           id IS NULL AS id_missing,
           title IS NULL AS title_missing,
           duration_ms IS NULL AS duration_missing,
           streams_1month IS NULL AS streams_missing,
           length(id) > 50 AS id_too_long,
           length(title) > 255 AS title_too_long,
           NOT regexp_full_match(duration_ms, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AS duration_unreadable
    FROM {{loadable_tracks}}
)
SELECT ordinal, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE ordinal) INTO NAME rule VALUE is_broken)
WHERE is_broken
