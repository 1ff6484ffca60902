WITH cells AS (
    SELECT 'title_basics' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: to_json(COLUMNS(*))} FROM titles)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_ratings', *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: to_json(COLUMNS(*))} FROM ratings)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'name_basics', *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: to_json(COLUMNS(*))} FROM people)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_principals', *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: to_json(COLUMNS(*))} FROM credits)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_akas', *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: to_json(COLUMNS(*))} FROM akas)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE kind WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string'
                 ELSE 'array<string>' END AS data_type,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       sum(CASE kind WHEN 'INTEGER' THEN coalesce(try_cast(value AS BIGINT), 0)
                     WHEN 'VARCHAR[]' THEN coalesce(json_array_length(value), 0)::BIGINT END)::BIGINT AS total
FROM (SELECT table_name, column_name, unnest(cell) FROM cells)
GROUP BY table_name, column_name, kind
