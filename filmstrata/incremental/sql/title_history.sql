WITH moments AS (
    SELECT tconst, changed_at, titleType, primaryTitle, startYear,
           CASE WHEN op IS DISTINCT FROM 'delete' THEN (titleType, primaryTitle, startYear) END AS state
    FROM (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM changes)
    QUALIFY row_number() OVER (PARTITION BY tconst, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST) AS ended_at FROM turns
)
SELECT tconst, (row_number() OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST))::INTEGER AS version_no,
       titleType, primaryTitle, startYear,
       make_timestamp(epoch_us(changed_at)) AS valid_from, make_timestamp(epoch_us(ended_at)) AS valid_to,
       ended_at IS NULL AS is_current
FROM periods
WHERE state IS NOT NULL
