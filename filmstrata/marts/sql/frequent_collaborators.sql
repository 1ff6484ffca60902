SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles,
       min(startYear) AS first_year, max(startYear) AS last_year
FROM worked_on a JOIN worked_on b USING (tconst) LEFT JOIN distinct_titles USING (tconst)
WHERE a.nconst < b.nconst
GROUP BY ALL
HAVING count(*) >= 3
