WITH checked AS (
    SELECT 'title_basics' AS table_name, tconst AS record_id, column_name, value
    FROM title_basics UNPIVOT (value FOR column_name IN (isAdult, startYear, endYear, runtimeMinutes))
    UNION ALL SELECT 'title_ratings', tconst, column_name, value
    FROM title_ratings UNPIVOT (value FOR column_name IN (averageRating, numVotes))
    UNION ALL SELECT 'name_basics', nconst, column_name, value
    FROM name_basics UNPIVOT (value FOR column_name IN (birthYear, deathYear))
    UNION ALL SELECT 'title_principals', tconst, column_name, value
    FROM title_principals UNPIVOT INCLUDE NULLS (value FOR column_name IN (ordering, nconst))
    UNION ALL SELECT 'title_akas', titleId, column_name, value
    FROM title_akas UNPIVOT INCLUDE NULLS (value FOR column_name IN (ordering, isOriginalTitle))
)
SELECT table_name, record_id, column_name,
       nullif(nullif(value, ''), '\N') AS raw_value,
       CASE WHEN raw_value IS NULL THEN 'missing_key' ELSE 'bad_number' END AS reason
FROM checked
WHERE CASE WHEN raw_value IS NULL THEN column_name IN ('ordering', 'nconst')
           WHEN column_name = 'nconst' THEN false
           WHEN column_name = 'averageRating' THEN NOT regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')
           ELSE try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL END
