SELECT 'raw/' || file_path AS raw_path,
       regexp_extract(file_path, '([^/]*)\.tsv$', 1) AS feed,
       count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM landing_lines
WHERE ends_with(file_path, '.tsv')
GROUP BY file_path
