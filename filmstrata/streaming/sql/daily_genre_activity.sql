SELECT make_timestamp(epoch_us(exported_at))::DATE AS activity_date, genre,
       count(*) AS updates, count(DISTINCT tconst) AS titles, avg(averageRating) AS mean_rating
FROM valid_updates LEFT JOIN has_genre USING (tconst)
GROUP BY ALL
