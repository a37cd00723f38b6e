SELECT ordinal, id_artist, id, title, streams_1month, count(*) OVER track AS deliveries
FROM raw_tracks
WINDOW track AS (
    PARTITION BY [coalesce(lower(trim(part, {{white_space}})), '') FOR part IN [id_artist, id, title]])
QUALIFY ordinal = min(ordinal) OVER track
