SELECT table_name, titleType, startYear, count(*) AS row_count
FROM (
    SELECT 'fact_final' AS table_name, titleType, startYear FROM fact_final
    UNION ALL SELECT 'dim_titles', titleType, startYear FROM dim_titles
    UNION ALL SELECT 'dim_peoples', NULL, NULL FROM dim_peoples
    UNION ALL SELECT 'dim_genres', NULL, NULL FROM dim_genres
    UNION ALL SELECT 'dim_professions', NULL, NULL FROM dim_professions
    UNION ALL SELECT 'fact_title_related', NULL, NULL FROM fact_title_related
    UNION ALL SELECT 'fact_people_related', NULL, NULL FROM fact_people_related
)
GROUP BY ALL
