SELECT *
FROM {{monthly_streams_with_unnamed_places}}
WHERE CASE level WHEN 'region' THEN region ELSE country END <> ''
