SELECT region, titleType, count(DISTINCT tconst) AS titles,
       count(DISTINCT tconst) FILTER (title <> primaryTitle) AS retitled,
       count(DISTINCT language) AS languages, count(DISTINCT tconst) / max(type_titles) AS coverage
FROM akas
JOIN (SELECT *, count(*) OVER (PARTITION BY titleType) AS type_titles FROM distinct_titles) ON titleId = tconst
WHERE region IS NOT NULL
GROUP BY region, titleType
