WITH last_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1
),
titles_now AS (
    SELECT tconst, titleType, startYear, genres FROM titles WHERE tconst NOT IN (SELECT tconst FROM changes)
    UNION ALL SELECT tconst, titleType, startYear, genres FROM last_changes WHERE op <> 'delete'
),
fact_now AS (
    SELECT tconst, titleType, startYear
    FROM (SELECT tconst, unnest(genres) FROM titles_now)
    JOIN titles_now USING (tconst)
    LEFT JOIN ratings USING (tconst)
    LEFT JOIN fact_people_related ON people_known_for_title = tconst
)
SELECT titleType, startYear, count(*) FILTER (is_now) AS row_count,
       bool_or(tconst IN (SELECT tconst FROM changes)) AS rewritten
FROM (SELECT *, true AS is_now FROM fact_now UNION ALL SELECT tconst, titleType, startYear, false FROM fact_final)
GROUP BY titleType, startYear
HAVING bool_or(is_now)
