SELECT parentTconst, count(*) AS rated_seasons,
       first(rating ORDER BY seasonNumber) AS first_rating, last(rating ORDER BY seasonNumber) AS last_rating,
       covar_pop(rating, seasonNumber) / var_pop(seasonNumber) AS change_per_season
FROM (
    SELECT parentTconst, seasonNumber, sum(averageRating::DOUBLE * numVotes) / sum(numVotes) AS rating
    FROM (SELECT DISTINCT * FROM episodes WHERE parentTconst IS NOT NULL AND seasonNumber IS NOT NULL)
    JOIN rated USING (tconst)
    GROUP BY parentTconst, seasonNumber
)
GROUP BY parentTconst
HAVING count(*) >= 2
