SELECT tconst, unnest(genres) AS genre FROM titles
