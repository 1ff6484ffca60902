SELECT DISTINCT tconst, primaryTitle, ordering, nconst, primaryName, category
FROM credits JOIN distinct_titles USING (tconst) JOIN distinct_people USING (nconst)
