SELECT * REPLACE (try_cast(regexp_extract(runtimeMinutes, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS runtimeMinutes)
FROM fact_final
