WITH entities AS (
    SELECT DISTINCT qid, CASE WHEN json_valid(entity_json) THEN entity_json ELSE '{}' END AS document
    FROM kb_entities
),
claims AS (
    SELECT qid,
           coalesce(document ->> '$.labels.it.value', document ->> '$.labels.en.value') AS label,
           [json_extract_string(document, '$.claims.' || id || '[0].mainsnak.datavalue.value.time')[2:11]
            FOR id IN ['P569', 'P2031', 'P2032', 'P571']] AS times,
           [CASE WHEN '00' NOT IN (date[6:7], date[9:10]) THEN date END FOR date IN times] AS dates,
           [json_extract_string(document, '$.claims.' || id || '[0].mainsnak.datavalue.value.id')
            FOR id IN ['P19', 'P27', 'P740', 'P495']] AS targets
    FROM entities
)
SELECT entity.qid,
       entity.dates[1] AS birth_date, entity.dates[2] AS active_start,
       entity.dates[3] AS active_end, entity.dates[4] AS formation_date,
       born.label AS birth_place, citizen.label AS nationality,
       formed.label AS formation_place, origin.label AS origin_country
FROM claims entity
LEFT JOIN claims born ON born.qid = entity.targets[1]
LEFT JOIN claims citizen ON citizen.qid = entity.targets[2]
LEFT JOIN claims formed ON formed.qid = entity.targets[3]
LEFT JOIN claims origin ON origin.qid = entity.targets[4]
