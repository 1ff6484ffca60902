SELECT DISTINCT tconst, ordering, nconst,
       generate_subscripts(names, 1)::INTEGER AS character_no, unnest(names) AS character_name
FROM (
    SELECT *, json_extract_string(document, '$[*]') AS names
    FROM (SELECT *, CASE WHEN json_valid(characters) THEN characters END AS document FROM credits)
    WHERE json_type(document) = 'ARRAY'
      AND list_distinct(json_type(document, '$[*]')) = ['VARCHAR']
      AND NOT regexp_matches(document, ',\s*\]\s*$')
)
