-- Every name in the tracks' featured lists, numbered in delivery order.
SELECT ordinal, name, row_number() OVER (ORDER BY ordinal, place) AS turn
FROM (
    SELECT ordinal, trim(unnest(pieces), {{white_space}}) AS name,
           generate_subscripts(pieces, 1) AS place
    FROM (SELECT ordinal,
                 string_split(regexp_replace(featured_artists, '[\[\]''"]', '', 'g'), ',') AS pieces
          FROM {{loadable_tracks}})
)
WHERE name <> ''
