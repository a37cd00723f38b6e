SELECT row_number() OVER (ORDER BY min(ordinal)) AS category_id,
       album_type AS melody_cat, language AS lyrics_cat
FROM {{loadable_tracks}}
GROUP BY album_type, language
