SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC, numVotes DESC, tconst))::INTEGER AS rnk,
       tconst, primaryTitle, averageRating, numVotes
FROM has_genre JOIN distinct_titles USING (tconst) JOIN rated USING (tconst)
WHERE numVotes >= 10
QUALIFY rnk <= 3
