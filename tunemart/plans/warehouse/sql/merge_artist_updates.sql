WITH winners AS (
    SELECT ordinal, listed.id_author, listed.name,
           CASE upper(listed.gender) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
                ELSE listed.gender END AS gender,
           CASE WHEN regexp_full_match(COLUMNS(['birth_date', 'active_start']), '\d{4}-\d\d-\d\d')
                 AND COLUMNS(['birth_date', 'active_start']) >= '0001'
                THEN try_cast(COLUMNS(['birth_date', 'active_start']) AS DATE) END
    FROM {{listed_artists}} listed JOIN {{tidy_artists}} USING (ordinal)
    WHERE listed.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listed.id_author ORDER BY ordinal DESC) = 1
)
SELECT artist_id, id_author, own.name,
       coalesce(own.gender, winners.gender) AS gender,
       coalesce(own.birth_date, winners.birth_date) AS birth_date,
       coalesce(own.active_start, winners.active_start) AS active_start,
       CASE WHEN (own.gender IS NULL AND winners.gender IS NOT NULL)
              OR (own.birth_date IS NULL AND winners.birth_date IS NOT NULL)
              OR (own.active_start IS NULL AND winners.active_start IS NOT NULL)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_artist own LEFT JOIN winners USING (id_author)
UNION ALL
SELECT (SELECT coalesce(max(artist_id), 0) FROM dim_artist) + row_number() OVER (ORDER BY ordinal),
       id_author, name, gender, birth_date, active_start, 'inserted'
FROM winners ANTI JOIN dim_artist USING (id_author)
