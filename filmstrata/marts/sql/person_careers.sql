WITH main AS (
    SELECT nconst, category AS main_category
    FROM credits
    WHERE category IS NOT NULL
    GROUP BY nconst, category
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY count(DISTINCT tconst) DESC, category) = 1
),
years AS (
    SELECT *, startYear - row_number() OVER (PARTITION BY nconst ORDER BY startYear) AS run
    FROM (SELECT DISTINCT nconst, startYear FROM worked_on JOIN distinct_titles USING (tconst))
    WHERE startYear IS NOT NULL
),
spans AS (
    SELECT nconst, min(startYear) AS first_year, max(startYear) AS last_year, count(*) AS active, max(length) AS longest
    FROM (SELECT *, count(*) OVER (PARTITION BY nconst, run) AS length FROM years)
    GROUP BY nconst
)
SELECT nconst, primaryName, titles, main_category, first_year, last_year,
       coalesce(active, 0) AS active_years, coalesce(longest, 0) AS longest_run
FROM (SELECT nconst, count(*) AS titles FROM worked_on GROUP BY nconst)
LEFT JOIN distinct_people USING (nconst) LEFT JOIN main USING (nconst) LEFT JOIN spans USING (nconst)
