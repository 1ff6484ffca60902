SELECT profession, (row_number() OVER (PARTITION BY profession ORDER BY votes DESC, nconst))::INTEGER AS rnk,
       nconst, primaryName, rated_titles, votes, weighted_rating
FROM (
    SELECT nconst, count(*) AS rated_titles, sum(numVotes)::BIGINT AS votes,
           sum(averageRating::DOUBLE * numVotes) / sum(numVotes) AS weighted_rating
    FROM known_for JOIN rated USING (tconst)
    GROUP BY nconst
)
JOIN has_profession USING (nconst)
JOIN distinct_people USING (nconst)
QUALIFY rnk <= 10
