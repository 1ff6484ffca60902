WITH numbers AS (
    SELECT 'title_basics' AS table_name, column_name, value
    FROM title_basics UNPIVOT INCLUDE NULLS (value FOR column_name IN (isAdult, startYear, endYear))
    UNION ALL SELECT 'title_ratings', column_name, value
    FROM title_ratings UNPIVOT INCLUDE NULLS (value FOR column_name IN (averageRating, numVotes))
    UNION ALL SELECT 'name_basics', column_name, value
    FROM name_basics UNPIVOT INCLUDE NULLS (value FOR column_name IN (birthYear, deathYear))
    UNION ALL SELECT 'title_principals', 'ordering', ordering FROM title_principals
    UNION ALL SELECT 'title_akas', column_name, value
    FROM title_akas UNPIVOT INCLUDE NULLS (value FOR column_name IN (ordering, isOriginalTitle))
),
judged AS (
    SELECT *, value NOT IN ('', '\N') AS is_present,
           CASE WHEN column_name = 'averageRating' THEN regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')
                ELSE try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NOT NULL END AS is_good
    FROM numbers
)
SELECT *, sum(bad_values) OVER (PARTITION BY table_name) = 0 AS table_passes
FROM (
    SELECT table_name, column_name,
           count(*) FILTER (is_present) AS present_values,
           count(*) FILTER (is_present AND NOT is_good) AS bad_values,
           min(value) FILTER (is_present AND NOT is_good) AS first_bad_value
    FROM judged
    GROUP BY ALL
)
