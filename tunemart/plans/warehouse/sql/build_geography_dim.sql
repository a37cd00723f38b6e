SELECT row_number() OVER (ORDER BY min([ordinal, turn])) AS artist_geo_id,
       place[1] AS city, place[2] AS province, place[3] AS region, place[4] AS country,
       place[5] AS cell
FROM (SELECT ordinal, unnest([1, 2]) AS turn, unnest([current_place, place_of_birth]) AS place
      FROM {{listed_artists}})
WHERE list_count(place) > 0
GROUP BY place
