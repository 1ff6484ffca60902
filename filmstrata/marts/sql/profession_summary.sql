SELECT profession, count(DISTINCT nconst) AS people,
       count(DISTINCT nconst) FILTER (tconst IS NOT NULL) AS people_with_titles, count(DISTINCT tconst) AS titles
FROM has_profession LEFT JOIN known_for USING (nconst)
GROUP BY profession
