-- The age and the career's first year of each raw artist, from dates shaped YYYY-MM-DD.
SELECT region, (2025 - birth_date)::INTEGER AS age, active_start AS start_year
FROM (
    SELECT region,
           CASE WHEN regexp_full_match(COLUMNS(['birth_date', 'active_start']), '\d{4}-\d\d-\d\d')
                THEN nullif(year(try_cast(COLUMNS(['birth_date', 'active_start']) AS DATE)), 0) END
    FROM {{tidy_artists}}
)
