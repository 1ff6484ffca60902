WITH listed AS (
    SELECT * FROM (
        SELECT tconst, 'director' AS crew_role, unnest(directors) AS nconst FROM crew
        UNION ALL SELECT tconst, 'writer', unnest(writers) FROM crew
    )
    WHERE nconst <> ''
),
credited AS (SELECT tconst, category, nconst FROM credits WHERE category IN ('director', 'writer') AND nconst NOT NULL)
SELECT *, 'title_crew' AS only_in FROM (FROM listed EXCEPT FROM credited)
UNION ALL SELECT *, 'title_principals' FROM (FROM credited EXCEPT FROM listed)
