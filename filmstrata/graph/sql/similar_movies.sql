WITH teams AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS size
    FROM worked_on
    WHERE tconst IN (SELECT tconst FROM titles WHERE titleType = 'movie')
    QUALIFY size >= 3
)
SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, count(*) AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM teams a JOIN teams b ON a.nconst = b.nconst AND a.tconst < b.tconst
GROUP BY a.tconst, b.tconst, a.size, b.size
HAVING similarity >= 0.5
