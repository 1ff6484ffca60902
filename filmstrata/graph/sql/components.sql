WITH RECURSIVE colleagues AS (
    SELECT DISTINCT a.nconst, b.nconst AS other FROM worked_on a JOIN worked_on b USING (tconst)
),
labels (nconst, component_id) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst FROM worked_on
    UNION ALL
    SELECT other, min(lowered.component_id)
    FROM labels lowered JOIN colleagues USING (nconst) JOIN recurring.labels held ON held.nconst = other
    WHERE lowered.component_id < held.component_id
    GROUP BY other
)
SELECT nconst, component_id, people, titles
FROM labels JOIN (
    SELECT component_id, count(DISTINCT nconst) AS people, count(DISTINCT tconst) AS titles
    FROM labels JOIN worked_on USING (nconst)
    GROUP BY component_id
) USING (component_id)
