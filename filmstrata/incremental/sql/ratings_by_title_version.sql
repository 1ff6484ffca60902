WITH moments AS (
    SELECT tconst, coalesce(epoch_us(changed_at), -9223372036854775807) AS since, titleType, primaryTitle, startYear,
           CASE WHEN op IS DISTINCT FROM 'delete' THEN (titleType, primaryTitle, startYear) END AS state
    FROM (SELECT * FROM titles UNION ALL BY NAME SELECT * FROM changes)
    QUALIFY row_number() OVER (PARTITION BY tconst, changed_at ORDER BY change_id DESC) = 1
),
turns AS (SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tconst ORDER BY since)),
versions AS (
    SELECT *, (row_number() OVER (PARTITION BY tconst ORDER BY since))::INTEGER AS version_no
    FROM (SELECT *, lead(since) OVER (PARTITION BY tconst ORDER BY since) AS until FROM turns)
    WHERE state IS NOT NULL
)
SELECT valid_updates.tconst, version_no, averageRating, numVotes,
       make_timestamp(epoch_us(exported_at)) AS exported_at, update_id, titleType, primaryTitle, startYear
FROM valid_updates
LEFT JOIN versions
    ON versions.tconst = valid_updates.tconst
    AND since <= epoch_us(exported_at)
    AND epoch_us(exported_at) < coalesce(until, 9223372036854775807)
