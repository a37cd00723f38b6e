WITH dated AS (
    SELECT is_trending,
           monthname(make_date(2000, date_id // 100 % 100, 1)) AS month_name,
           dayname(try_strptime(printf('%08d', date_id), '%Y%m%d')) AS the_day
    FROM {{trend_flags}}
    WHERE date_id > 0 AND date_id // 100 % 100 BETWEEN 1 AND 12
),
both_levels AS (
    SELECT * FROM dated WHERE the_day IS NOT NULL
    UNION ALL
    SELECT is_trending, month_name, 'zz_Monthly Summary' FROM dated
)
SELECT month_name, the_day,
       sum(is_trending)::BIGINT AS trending_count,
       count(*) AS total_released,
       printf('%.2f%%', (20000 * sum(is_trending) + count(*)) // (2 * count(*)) / 100)
           AS trending_percentage
FROM both_levels
GROUP BY ALL
