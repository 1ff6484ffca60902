SELECT column_name, count(*) FILTER (value IS NULL OR value IN ('', '\N')) AS null_count
FROM title_basics UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
