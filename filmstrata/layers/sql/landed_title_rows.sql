SELECT file_path, nullif(nullif(COLUMNS(* EXCLUDE (file_path)), ''), '\N')
FROM (
    SELECT file_path,
           fields[list_position(names, 'tconst')] AS tconst,
           fields[list_position(names, 'titleType')] AS titleType,
           fields[list_position(names, 'primaryTitle')] AS primaryTitle,
           fields[list_position(names, 'originalTitle')] AS originalTitle,
           fields[list_position(names, 'isAdult')] AS isAdult,
           fields[list_position(names, 'startYear')] AS startYear,
           fields[list_position(names, 'endYear')] AS endYear,
           fields[list_position(names, 'runtimeMinutes')] AS runtimeMinutes,
           fields[list_position(names, 'genres')] AS genres
    FROM (
        SELECT file_path, string_split(text, chr(9)) AS fields, string_split(header, chr(9)) AS names
        FROM file_lines
        WHERE file_name = 'title.basics.tsv' AND NOT is_header AND text NOT IN ('', header)
    )
)
