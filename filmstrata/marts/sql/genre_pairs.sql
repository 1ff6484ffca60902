WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM has_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles, a.size AS titles_a, b.size AS titles_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT tconst) FROM has_genre) / (a.size::DOUBLE * b.size) AS lift
FROM sized a JOIN sized b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
