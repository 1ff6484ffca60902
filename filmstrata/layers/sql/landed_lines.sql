SELECT file_path, place AS line_no, if(place = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place FROM landing_lines)
WHERE ends_with(file_path, '.tsv')
