WITH to_titles(table_name, column_name, orphan_id) AS (
    SELECT 'title_ratings', 'tconst', tconst FROM ratings
    UNION ALL SELECT 'title_principals', 'tconst', tconst FROM credits
    UNION ALL SELECT 'title_akas', 'titleId', titleId FROM akas
    UNION ALL SELECT 'title_episode', 'tconst', tconst FROM episodes
    UNION ALL SELECT 'title_episode', 'parentTconst', parentTconst FROM episodes
    UNION ALL SELECT 'title_crew', 'tconst', tconst FROM crew
    UNION ALL SELECT 'name_basics', 'knownForTitles', unnest(list_distinct(knownForTitles)) FROM people
),
to_people(table_name, column_name, orphan_id) AS (
    SELECT 'title_principals', 'nconst', nconst FROM credits
    UNION ALL SELECT 'title_crew', 'directors', unnest(list_distinct(directors)) FROM crew
    UNION ALL SELECT 'title_crew', 'writers', unnest(list_distinct(writers)) FROM crew
)
SELECT *, count(*) AS source_rows
FROM (
    SELECT * FROM to_titles WHERE orphan_id NOT IN (SELECT tconst FROM titles)
    UNION ALL SELECT * FROM to_people WHERE orphan_id NOT IN (SELECT nconst FROM people)
)
WHERE orphan_id <> ''
GROUP BY ALL
