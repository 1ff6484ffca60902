SELECT tconst, genre_id FROM (SELECT tconst, unnest(genres) AS genre FROM titles) LEFT JOIN dim_genres USING (genre)
