SELECT tconst, ordering, nconst, category, job, characters, count(*) AS copies FROM credits GROUP BY ALL
