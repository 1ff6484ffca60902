WITH sources AS (
    SELECT titleType, count(*) AS titles, coalesce(sum(numVotes), 0)::BIGINT AS source_votes
    FROM distinct_titles LEFT JOIN distinct_ratings USING (tconst)
    GROUP BY ALL
),
kept AS (
    SELECT titleType, count(DISTINCT tconst) AS kept_titles, count(DISTINCT tconst) FILTER (nconst IS NULL) AS unlinked,
           count(*) AS kept_rows, sum(numVotes) AS kept_votes
    FROM fact_final
    GROUP BY ALL
)
SELECT sources.titleType, titles, titles - coalesce(kept_titles, 0) AS lost_titles,
       coalesce(unlinked, 0) AS unlinked_titles, coalesce(kept_rows, 0) AS fact_rows,
       coalesce(kept_votes, 0)::BIGINT AS fact_votes, source_votes
FROM sources LEFT JOIN kept ON sources.titleType IS NOT DISTINCT FROM kept.titleType
