WITH gaps AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (PARTITION BY tconst ORDER BY changed_at) AS gap
    FROM (SELECT DISTINCT change_id, op, tconst, changed_at FROM changes)
)
SELECT tconst, make_timestamp(epoch_us(min(changed_at))) AS first_changed_at,
       make_timestamp(epoch_us(max(changed_at))) AS last_changed_at,
       count(*) AS changes, count(*) FILTER (op = 'delete') AS deletes
FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY tconst ORDER BY changed_at) AS session FROM gaps)
GROUP BY tconst, session
