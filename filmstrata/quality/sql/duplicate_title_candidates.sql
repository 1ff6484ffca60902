SELECT tconst, min(tconst) OVER alike AS lead_tconst, count(*) OVER alike AS group_size
FROM (SELECT *, regexp_replace(lower(primaryTitle), '[^\pL\pN]', '', 'g') AS match_name FROM distinct_titles)
WHERE titleType <> 'tvEpisode' AND startYear IS NOT NULL AND match_name <> ''
WINDOW alike AS (PARTITION BY titleType, startYear, match_name)
QUALIFY group_size > 1
