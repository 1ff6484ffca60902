SELECT tconst, genre_id, averageRating, numVotes, update_id
FROM has_genre
JOIN dim_genres USING (genre)
LEFT JOIN (
    SELECT * FROM (SELECT * FROM distinct_ratings UNION ALL BY NAME SELECT * FROM valid_updates)
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
) USING (tconst)
