-- Ratings are whole billionths; a score is ordered by its quotient, then by 24 digits of its remainder.
WITH entries AS (
    SELECT DISTINCT tconst, titleType, rated.numVotes::HUGEINT AS votes,
           (try_cast(title_ratings.averageRating AS DECIMAL(22, 9)) * 1000000000)::HUGEINT AS rating
    FROM distinct_titles JOIN rated USING (tconst) JOIN title_ratings USING (tconst)
),
totals AS (
    SELECT *, sum(rating) OVER (PARTITION BY titleType) AS total, count(*) OVER (PARTITION BY titleType) AS type_titles
    FROM entries
),
fractions AS (
    SELECT *, sign(total) * ((2 * abs(total) + type_titles * 10000000) // (2 * type_titles * 10000000)) AS hundredths,
           votes * rating + 1000 * hundredths * 10000000 AS top, votes + 1000 AS bottom
    FROM totals
)
SELECT tconst, titleType, top::DOUBLE / bottom::DOUBLE / 1e9 AS score,
       rank() OVER (
           PARTITION BY titleType ORDER BY top // bottom DESC, top % bottom * 1000000000000000000000000 // bottom DESC
       ) AS rnk,
       type_titles
FROM fractions
