WITH years AS (
    SELECT titleType, startYear, count(*) AS titles, count(numVotes) AS rated_titles,
           coalesce(sum(numVotes), 0)::BIGINT AS votes
    FROM distinct_titles LEFT JOIN rated USING (tconst)
    GROUP BY ALL
)
SELECT years.*,
       sum(earlier.titles * (earlier.startYear = years.startYear::BIGINT - 1)::INTEGER)::BIGINT AS previous_year_titles,
       sum(earlier.titles)::BIGINT AS titles_to_date
FROM years
LEFT JOIN years earlier ON earlier.titleType IS NOT DISTINCT FROM years.titleType
    AND earlier.startYear <= years.startYear
GROUP BY ALL
