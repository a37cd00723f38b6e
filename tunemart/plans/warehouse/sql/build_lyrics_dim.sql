SELECT row_number() OVER (ORDER BY min(ordinal)) AS lyrics_id, lyrics
FROM {{loadable_tracks}}
WHERE lyrics IS NOT NULL
GROUP BY lyrics
UNION ALL
SELECT -1, NULL
