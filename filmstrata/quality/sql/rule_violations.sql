SELECT 'adult_flag' AS rule, tconst, NULL::VARCHAR AS nconst FROM titles WHERE isAdult NOT IN (0, 1)
UNION SELECT 'ends_before_start', tconst, NULL FROM titles WHERE endYear < startYear
UNION SELECT 'runtime_not_positive', tconst, NULL FROM titles
      WHERE try_cast(regexp_extract(runtimeMinutes, '^ *([+-]?\d+) *$', 1) AS INTEGER) < 1
UNION SELECT 'rating_range', tconst, NULL FROM title_ratings
      WHERE regexp_full_match(averageRating, ' *[+-]?\d+(\.\d+)? *')
        AND (try_cast(averageRating AS DECIMAL(38, 30)) BETWEEN 1 AND 10) IS NOT TRUE
UNION SELECT 'votes_not_positive', tconst, NULL FROM ratings WHERE numVotes < 1
UNION SELECT 'dies_before_birth', NULL, nconst FROM people WHERE deathYear < birthYear
UNION SELECT 'credited_before_birth', tconst, nconst
      FROM worked_on JOIN distinct_titles USING (tconst) JOIN distinct_people USING (nconst)
      WHERE birthYear > startYear
