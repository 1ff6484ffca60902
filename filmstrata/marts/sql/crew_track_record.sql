SELECT tconst, crew_role, nconst, startYear, averageRating,
       count(*) OVER earlier AS earlier_titles, avg(averageRating) OVER earlier AS earlier_rating
FROM (
    SELECT tconst, 'director' AS crew_role, unnest(directors) AS nconst FROM crew
    UNION SELECT tconst, 'writer', unnest(writers) FROM crew
)
JOIN distinct_titles USING (tconst) LEFT JOIN distinct_ratings USING (tconst)
WHERE nconst <> '' AND startYear IS NOT NULL
WINDOW earlier AS (
    PARTITION BY nconst, crew_role ORDER BY startYear::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
