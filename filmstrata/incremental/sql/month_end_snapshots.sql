WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(exported_at)))::DATE AS month_start FROM updates
),
states AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(exported_at)))::DATE AS since FROM valid_updates
    UNION ALL BY NAME SELECT *, '-infinity'::DATE AS since FROM distinct_ratings
)
SELECT month_start, tconst, averageRating, numVotes,
       count(*) FILTER (since = month_start) OVER (PARTITION BY month_start, tconst) AS updates
FROM months JOIN states ON since <= month_start
QUALIFY row_number() OVER (PARTITION BY month_start, tconst ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
