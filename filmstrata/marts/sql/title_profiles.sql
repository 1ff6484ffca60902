WITH casts AS (
    SELECT tconst, count(*) AS cast_size,
           list({nconst: nconst, primaryName: primaryName} ORDER BY billing NULLS LAST, nconst)[:5] AS top_cast
    FROM (
        SELECT tconst, nconst, min(ordering) AS billing
        FROM credits
        WHERE nconst IS NOT NULL AND category IN ('actor', 'actress', 'self')
        GROUP BY ALL
    )
    LEFT JOIN distinct_people USING (nconst)
    GROUP BY tconst
),
directed AS (
    SELECT DISTINCT tconst, list_sort(list_distinct(list_filter(directors, lambda id: id <> ''))) AS directors FROM crew
),
shown AS (
    SELECT titleId AS tconst, list_sort(list(DISTINCT region)) AS regions
    FROM akas WHERE region IS NOT NULL GROUP BY ALL
)
SELECT tconst, primaryTitle, coalesce(directors, []) AS directors, coalesce(cast_size, 0) AS cast_size,
       coalesce(top_cast, []) AS top_cast, coalesce(regions, []) AS regions
FROM distinct_titles LEFT JOIN directed USING (tconst) LEFT JOIN casts USING (tconst) LEFT JOIN shown USING (tconst)
