SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
       try_cast(runtimeMinutes AS INTEGER) AS runtimeMinutes,
       nullif(list_filter(genres, lambda item, place: item <> '' AND list_position(genres, item) = place), []) AS genres
FROM distinct_titles
WHERE tconst NOT IN (
    SELECT tconst
    FROM title_basics UNPIVOT (value FOR column_name IN (isAdult, startYear, endYear, runtimeMinutes))
    WHERE value NOT IN ('', '\N') AND try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
)
