SELECT tconst, primaryTitle, titleType, startYear,
       try_cast(regexp_extract(runtimeMinutes, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS runtimeMinutes,
       genres, averageRating, numVotes
FROM distinct_titles LEFT JOIN distinct_ratings USING (tconst)
