WITH titles_now AS (
    SELECT * FROM (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM changes)
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
),
ratings_now AS (
    SELECT tconst, averageRating, numVotes FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM valid_updates)
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT tconst, nconst, profession, nullif(genre, '') AS genre, averageRating, numVotes, primaryTitle, originalTitle,
       isAdult, endYear, runtimeMinutes, titleType, startYear
FROM (SELECT *, unnest(genres) AS genre FROM titles_now)
LEFT JOIN ratings_now USING (tconst)
LEFT JOIN fact_people_related ON people_known_for_title = tconst
LEFT JOIN dim_professions USING (profession_id)
