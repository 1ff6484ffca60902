WITH RECURSIVE arcs AS (
    SELECT *, count(*) OVER (PARTITION BY is_person, node) AS edges
    FROM (
        SELECT true AS is_person, nconst AS node, tconst AS other FROM worked_on
        UNION ALL SELECT false, tconst, nconst FROM worked_on
    )
),
scores (step, is_person, node, degree, score) AS (
    SELECT DISTINCT 0, is_person, node, edges, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT step + 1, NOT is_person, other, count(*), 0.15 + 0.85 * sum(score / edges)
    FROM scores JOIN arcs USING (is_person, node)
    WHERE step < 10
    GROUP BY step, is_person, other
)
SELECT node AS nconst, degree AS titles, score FROM scores WHERE step = 10 AND is_person
