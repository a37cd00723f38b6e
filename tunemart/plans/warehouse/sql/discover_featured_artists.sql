WITH mentions AS (
    SELECT *, lower(name) AS text FROM {{featured_mentions}}
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY turn) = 1
),
names AS (
    SELECT lower(name) AS text, 0 AS turn FROM {{listed_artists}}
    UNION ALL
    SELECT text, turn FROM mentions
)
SELECT row_number() OVER (ORDER BY mentions.turn) AS stub_number, name, ordinal AS first_ordinal
FROM mentions ANTI JOIN names ON names.turn < mentions.turn AND contains(names.text, mentions.text)
