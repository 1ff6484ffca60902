SELECT * EXCLUDE (copies), (sum(copies) OVER same_key)::BIGINT AS source_rows, count(*) OVER same_key AS versions
FROM (SELECT *, count(*) AS copies FROM akas WHERE ordering IS NOT NULL GROUP BY ALL)
WINDOW same_key AS (PARTITION BY titleId, ordering)
QUALIFY 1 = row_number() OVER (
    PARTITION BY titleId, ordering
    ORDER BY list_count([title, region, language, types::VARCHAR, attributes::VARCHAR, isOriginalTitle::VARCHAR]) DESC,
             title DESC NULLS LAST, region DESC NULLS LAST, language DESC NULLS LAST, types DESC NULLS LAST,
             attributes DESC NULLS LAST, isOriginalTitle DESC NULLS LAST
)
