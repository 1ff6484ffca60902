WITH numbers(feed, id, number) AS (
    SELECT 'titles', tconst, unnest([isAdult, startYear, endYear, runtimeMinutes]) FROM title_basics
    UNION ALL SELECT 'ratings', tconst, numVotes FROM title_ratings
    UNION ALL SELECT 'people', nconst, unnest([birthYear, deathYear]) FROM name_basics
),
invalid AS (
    SELECT feed, id FROM numbers
    WHERE number NOT IN ('', '\N') AND try_cast(regexp_extract(number, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
    UNION ALL
    SELECT 'ratings', tconst FROM title_ratings
    WHERE averageRating NOT IN ('', '\N') AND NOT regexp_full_match(averageRating, ' *[+-]?\d+(\.\d+)? *')
),
by_genre AS (
    SELECT *, unnest(genres) AS genre FROM distinct_titles ANTI JOIN invalid ON feed = 'titles' AND id = tconst
),
valid_ratings AS (SELECT * FROM distinct_ratings ANTI JOIN invalid ON feed = 'ratings' AND id = tconst),
by_profession AS (
    SELECT *, unnest(primaryProfession) AS profession
    FROM distinct_people ANTI JOIN invalid ON feed = 'people' AND id = nconst
)
SELECT tconst, nconst, nullif(profession, '') AS profession, nullif(genre, '') AS genre, averageRating, numVotes,
       primaryTitle, originalTitle, isAdult, endYear, runtimeMinutes, titleType, startYear
FROM by_genre
LEFT JOIN valid_ratings USING (tconst)
LEFT JOIN (SELECT nconst, profession, unnest(knownForTitles) AS tconst FROM by_profession) USING (tconst)
