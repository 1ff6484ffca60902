SELECT file_path, line_no,
       CASE WHEN text = '' THEN 'empty_line' WHEN text = header THEN 'repeated_header'
            WHEN found_fields < expected_fields THEN 'too_few_fields'
            WHEN found_fields > expected_fields THEN 'too_many_fields' END AS reason,
       expected_fields, found_fields, line_text
FROM (
    SELECT *, len(string_split(header, chr(9)))::INTEGER AS expected_fields,
           len(string_split(text, chr(9)))::INTEGER AS found_fields
    FROM file_lines
    WHERE ends_with(file_path, '.tsv') AND NOT is_header
)
WHERE reason IS NOT NULL
