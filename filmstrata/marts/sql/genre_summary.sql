SELECT genre, count(*) AS titles, count(numVotes) AS rated_titles, coalesce(sum(numVotes), 0)::BIGINT AS votes,
       avg(averageRating) AS mean_rating, sum(averageRating::DOUBLE * numVotes) / sum(numVotes) AS weighted_rating
FROM has_genre LEFT JOIN rated USING (tconst)
GROUP BY genre
