SELECT regexp_extract(file_path, '([^/]*)\.tsv$', 1) AS feed,
       count(DISTINCT file_path) AS file_count,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM landing_lines
WHERE ends_with(file_path, '.tsv')
GROUP BY feed
