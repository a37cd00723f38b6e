WITH artists AS (
    SELECT ordinal, nullif(trim(COLUMNS(* EXCLUDE ordinal), {{white_space}}), '') FROM raw_artists
),
facts AS (
    SELECT qid, nullif(trim(COLUMNS(* EXCLUDE qid), {{white_space}}), '')
    FROM {{extract_entity_claims}}
),
fetched AS (
    SELECT ordinal, summary, facts.*
    FROM (SELECT lower(name) AS name, max(ordinal) AS ordinal FROM artists GROUP BY 1)
    JOIN {{link_artist_pages}} USING (name)
    JOIN (SELECT DISTINCT lang, page_id, summary FROM kb_pages) USING (lang, page_id)
    LEFT JOIN facts USING (qid)
),
merged AS (
    SELECT ordinal, name, coalesce(field_names, []) AS cleared,
           nullif(coalesce(trim(summary, {{white_space}}), description), '') AS description,
           coalesce(own.birth_date, fetched.birth_date, formation_date) AS birth_date,
           coalesce(own.birth_place, fetched.birth_place, formation_place) AS birth_place,
           coalesce(own.nationality, fetched.nationality) AS nationality,
           coalesce(own.active_start, fetched.active_start) AS active_start,
           coalesce(own.active_end, fetched.active_end) AS active_end,
           coalesce(country, origin_country) AS country
    FROM artists own
    LEFT JOIN fetched USING (ordinal)
    LEFT JOIN curation_rules ON kind = 'blank_fields' AND subject = lower(name)
),
corrected AS (
    SELECT ordinal, name,
           CASE WHEN NOT list_contains(cleared, alias(COLUMNS(* EXCLUDE (ordinal, name, cleared))))
                THEN COLUMNS(* EXCLUDE (ordinal, name, cleared)) END
    FROM merged
)
SELECT * REPLACE (
    CASE WHEN NOT contains(birth_date, '-00-') THEN birth_date END AS birth_date,
    CASE WHEN NOT contains(active_start, '-00-') THEN active_start END AS active_start,
    CASE WHEN NOT contains(active_end, '-00-') THEN active_end END AS active_end,
    coalesce(country, CASE WHEN nationality ILIKE '%ital%' THEN 'Italia' END) AS country)
FROM corrected
