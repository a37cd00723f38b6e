WITH searches AS (
    SELECT name, replacement,
           [lower(word) FOR word IN regexp_extract_all(coalesce(replacement, name), '[\pL\pN]+')]
               AS wanted
    FROM (SELECT DISTINCT lower(trim(name, {{white_space}})) AS name FROM raw_artists)
    LEFT JOIN curation_rules ON kind = 'page_title' AND subject = name
    WHERE name <> ''
),
titles AS (
    SELECT *, list_distinct([lower(word) FOR word IN regexp_extract_all(title, '[\pL\pN]+')]) AS words
    FROM kb_pages WHERE lang IN ('it', 'en')
),
hits AS (
    SELECT name, 'title' AS matched_by, 0 AS n_words, lang, page_id, title, qid
    FROM searches JOIN titles ON title = replacement
    UNION ALL
    SELECT name, 'search', len(words), lang, page_id, title, qid
    FROM searches JOIN (SELECT *, unnest(words) AS word FROM titles) ON word = wanted[1]
    WHERE list_has_all(words, wanted)
)
SELECT name, coalesce(hits.matched_by, 'none') AS matched_by, lang, page_id, title, qid
FROM searches LEFT JOIN hits USING (name)
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY hits.matched_by <> 'title', lang <> 'it', n_words, page_id) = 1
