SELECT tconst, nconst, startYear, averageRating, numVotes
FROM fact_final
WHERE titleType = 'movie' AND startYear BETWEEN 2010 AND 2019 AND numVotes >= 100
