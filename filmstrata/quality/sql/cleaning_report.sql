WITH delivered(table_name, key_texts, key_number, integers, rating, required) AS (
    SELECT 'title_basics', [tconst], NULL, [isAdult, startYear, endYear, runtimeMinutes], NULL, [] FROM title_basics
    UNION ALL SELECT 'title_ratings', [tconst], NULL, [numVotes], averageRating, [] FROM title_ratings
    UNION ALL SELECT 'name_basics', [nconst], NULL, [birthYear, deathYear], NULL, [] FROM name_basics
    UNION ALL SELECT 'title_akas', [titleId], ordering, [ordering, isOriginalTitle], NULL, [ordering] FROM title_akas
    UNION ALL
    SELECT 'title_principals', [tconst, nconst, category, job, characters], ordering, [ordering], NULL,
           [ordering, nconst]
    FROM title_principals
),
judged AS (
    SELECT table_name,
           ([nullif(nullif(part, ''), '\N') FOR part IN key_texts], try_cast(key_number AS INTEGER)) AS row_key,
           len([
               number FOR number IN integers
               IF number NOT IN ('', '\N')
                   AND try_cast(regexp_extract(number, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
           ]) = 0
           AND (coalesce(rating, '') IN ('', '\N') OR regexp_full_match(rating, ' *[+-]?\d+(\.\d+)? *'))
           AND len([part FOR part IN required IF coalesce(part, '') IN ('', '\N')]) = 0 AS is_valid
    FROM delivered
)
SELECT table_name,
       count(*) AS delivered_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows,
       count(*) FILTER (is_valid) - count(DISTINCT row_key) FILTER (is_valid) AS duplicate_rows,
       count(DISTINCT row_key) FILTER (is_valid) AS kept_rows
FROM judged
GROUP BY table_name
