WITH declarations(file_name, declared) AS (VALUES
    ('title.basics.tsv', ['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear', 'endYear',
                          'runtimeMinutes', 'genres']),
    ('title.ratings.tsv', ['tconst', 'averageRating', 'numVotes']),
    ('name.basics.tsv', ['nconst', 'primaryName', 'birthYear', 'deathYear', 'primaryProfession', 'knownForTitles']),
    ('title.principals.tsv', ['tconst', 'ordering', 'nconst', 'category', 'job', 'characters']),
    ('title.akas.tsv', ['titleId', 'ordering', 'title', 'region', 'language', 'types', 'attributes', 'isOriginalTitle'])
),
files AS (
    SELECT file_path, declared, string_split(header, chr(9)) AS found
    FROM file_lines JOIN declarations USING (file_name)
    WHERE is_header
),
expected AS (
    SELECT *, list_position(found, column_name) AS found_position
    FROM (
        SELECT file_path, found, unnest(declared) AS column_name, generate_subscripts(declared, 1) AS expected_position
        FROM files
    )
),
seen AS (SELECT file_path, unnest(found) AS column_name, generate_subscripts(found, 1) AS found_position FROM files),
findings AS (
    SELECT file_path, column_name,
           expected_position::INTEGER AS expected_position, found_position::INTEGER AS found_position,
           CASE WHEN expected_position IS NULL THEN 'extra' WHEN found_position IS NULL THEN 'missing'
                WHEN expected_position = found_position THEN 'ok' ELSE 'reordered' END AS status
    FROM expected FULL JOIN seen USING (file_path, column_name, found_position)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY file_path) AS file_ok FROM findings
