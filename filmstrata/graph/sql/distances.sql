WITH RECURSIVE colleagues AS (
    SELECT DISTINCT a.nconst, b.nconst AS other FROM worked_on a JOIN worked_on b USING (tconst)
),
reached (nconst, distance, via_nconst) USING KEY (nconst) AS (
    (SELECT nconst, 0, NULL::VARCHAR FROM worked_on GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1)
    UNION ALL
    SELECT other, min(distance) + 1, min(nconst)
    FROM reached JOIN colleagues USING (nconst)
    WHERE other NOT IN (SELECT nconst FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM (SELECT DISTINCT nconst FROM worked_on) LEFT JOIN reached USING (nconst)
