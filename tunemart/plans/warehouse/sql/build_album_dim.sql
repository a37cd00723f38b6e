SELECT row_number() OVER (ORDER BY ordinal) AS album_id, coalesce(id_album, '-1') AS id_album,
       coalesce(album_name, album) AS album_name, album_release_date
FROM (SELECT * FROM {{loadable_tracks}}
      QUALIFY row_number() OVER (PARTITION BY coalesce(id_album, '-1') ORDER BY ordinal) = 1)
