SELECT 'dim_titles' AS table_name, count(*) AS row_count FROM dim_titles
UNION ALL SELECT 'dim_peoples', count(*) FROM dim_peoples
UNION ALL SELECT 'dim_genres', count(*) FROM dim_genres
UNION ALL SELECT 'dim_professions', count(*) FROM dim_professions
UNION ALL SELECT 'fact_final', count(*) FROM fact_final
