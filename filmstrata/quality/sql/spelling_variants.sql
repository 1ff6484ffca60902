WITH mentions (table_name, column_name, value) AS (
    SELECT 'title_basics', 'titleType', titleType FROM titles
    UNION ALL SELECT 'title_basics', 'genres', unnest(list_distinct(genres)) FROM titles
    UNION ALL SELECT 'name_basics', 'primaryProfession', unnest(list_distinct(primaryProfession)) FROM people
    UNION ALL SELECT 'title_principals', 'category', category FROM credits
    UNION ALL SELECT 'title_akas', 'region', region FROM akas
    UNION ALL SELECT 'title_akas', 'language', language FROM akas
    UNION ALL SELECT 'title_akas', 'types', unnest(list_distinct(types)) FROM akas
),
spellings AS (
    SELECT *, lower(trim(value, ' ')) AS word, count(*) AS source_rows FROM mentions WHERE value <> '' GROUP BY ALL
),
usual AS (
    SELECT table_name, column_name, word, first(value ORDER BY source_rows DESC, value) AS usual_value
    FROM spellings GROUP BY ALL
)
SELECT table_name, column_name, value, source_rows, usual_value
FROM spellings JOIN usual USING (table_name, column_name, word)
WHERE value <> usual_value
