WITH links AS (SELECT * FROM has_profession JOIN known_for USING (nconst) JOIN has_genre USING (tconst))
SELECT *
FROM (SELECT profession, genre, count(DISTINCT nconst) AS people FROM links GROUP BY ALL)
JOIN (
    SELECT profession, genre, count(*) AS titles, coalesce(sum(numVotes), 0)::BIGINT AS votes,
           avg(averageRating) AS mean_rating
    FROM (SELECT DISTINCT profession, genre, tconst FROM links) LEFT JOIN rated USING (tconst)
    GROUP BY ALL
) USING (profession, genre)
