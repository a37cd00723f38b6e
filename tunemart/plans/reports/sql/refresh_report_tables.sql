SELECT 'songs_per_artist_year' AS report, count(*) AS n_rows FROM {{songs_per_artist_year}}
UNION ALL SELECT 'summer_winter_score', count(*) FROM {{summer_winter_score}}
UNION ALL SELECT 'regional_stream_ratio', count(*) FROM {{regional_stream_ratio}}
UNION ALL SELECT 'trend_flags', count(*) FROM {{trend_flags}}
UNION ALL SELECT 'artist_trend_stats', count(*) FROM {{artist_trend_stats}}
UNION ALL SELECT 'release_timing', count(*) FROM {{release_timing}}
UNION ALL SELECT 'explicit_topic_trends', count(*) FROM {{explicit_topic_trends}}
