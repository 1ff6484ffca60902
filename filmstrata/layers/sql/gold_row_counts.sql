SELECT 'title_akas' AS table_name, count(*) AS row_count FROM akas
UNION ALL SELECT 'title_principals', count(*) FROM credits
UNION ALL SELECT 'dim_titles', count(*) FROM dim_titles
UNION ALL SELECT 'dim_peoples', count(*) FROM dim_peoples
UNION ALL SELECT 'dim_genres', count(*) FROM dim_genres
UNION ALL SELECT 'dim_professions', count(*) FROM dim_professions
UNION ALL SELECT 'fact_title_related', count(*) FROM fact_title_related
UNION ALL SELECT 'fact_people_related', count(*) FROM fact_people_related
UNION ALL SELECT 'fact_final', count(*) FROM fact_final
