SELECT * EXCLUDE (tconst, averageRating, numVotes), count(*) AS titles, coalesce(sum(numVotes), 0)::BIGINT AS votes,
       sum(averageRating::DOUBLE * numVotes) / sum(numVotes) AS weighted_rating
FROM (
    SELECT grouping(titleType) = 0 AS by_type, grouping(decade) = 0 AS by_decade, grouping(genre) = 0 AS by_genre,
           titleType, decade, genre, tconst
    FROM (SELECT *, (floor(startYear / 10) * 10)::INTEGER AS decade FROM distinct_titles)
    LEFT JOIN has_genre USING (tconst)
    GROUP BY tconst, CUBE (titleType, decade, genre)
)
LEFT JOIN rated USING (tconst)
GROUP BY ALL
