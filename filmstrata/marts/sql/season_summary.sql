SELECT parentTconst, seasonNumber, count(*) AS episodes,
       greatest(max(episodeNumber), 0) - count(DISTINCT episodeNumber) FILTER (episodeNumber > 0) AS number_gaps,
       count(numVotes) AS rated_episodes, sum(averageRating::DOUBLE * numVotes) / sum(numVotes) AS weighted_rating,
       first(tconst ORDER BY averageRating DESC, numVotes DESC, tconst) FILTER (numVotes > 0) AS best_tconst
FROM (SELECT DISTINCT * FROM episodes WHERE parentTconst IS NOT NULL) LEFT JOIN rated USING (tconst)
GROUP BY parentTconst, seasonNumber
