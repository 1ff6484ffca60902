SELECT tconst, region, title AS local_title, language, title IS DISTINCT FROM primaryTitle AS differs
FROM akas JOIN distinct_titles ON titleId = tconst
WHERE title IS NOT NULL AND region IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tconst, region
    ORDER BY coalesce(list_contains(types, 'display'), false) DESC, ordering NULLS LAST, title, language NULLS LAST
)
