WITH texts AS (
    SELECT * FROM {{tidy_artists}}
    UNPIVOT INCLUDE NULLS (text FOR field IN (birth_date, active_start, active_end))
),
parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{4}(-\d\d?-|/\d\d?/)\d\d?')
                THEN regexp_split_to_array(text, '[-/]')
                WHEN regexp_full_match(text, '\d\d?(-\d\d?-|/\d\d?/)\d{4}')
                THEN list_reverse(regexp_split_to_array(text, '[-/]')) END::INTEGER[] AS part
    FROM texts
),
dates AS (
    SELECT *, CASE WHEN part[1] > 0 THEN try(make_date(part[1], part[2], part[3])) END AS date FROM parts
)
SELECT ordinal,
       max(date) FILTER (field = 'birth_date') AS birth_date,
       max(date) FILTER (field = 'active_start') AS active_start,
       max(date) FILTER (field = 'active_end') AS active_end,
       (count(*) FILTER (date IS NULL AND lower(text) NOT IN ('na', 'n/a', 'null')))::INTEGER
           AS n_unreadable
FROM dates
GROUP BY ordinal
