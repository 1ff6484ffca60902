SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, change_id
FROM (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM changes)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op IS DISTINCT FROM 'delete'
