-- Each feed with missing values as null, plain numbers typed and lists split. Repeated rows stay.
titles AS (
    SELECT tconst,
           nullif(nullif(COLUMNS(['titleType', 'primaryTitle', 'originalTitle', 'runtimeMinutes']), ''), '\N'),
           try_cast(regexp_extract(COLUMNS(['isAdult', 'startYear', 'endYear']), '^ *([+-]?\d+) *$', 1) AS INTEGER),
           string_split(nullif(nullif(genres, ''), '\N'), ',') AS genres
    FROM title_basics
),
ratings AS (
    SELECT tconst,
           try_cast(regexp_extract(averageRating, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS FLOAT) AS averageRating,
           try_cast(regexp_extract(numVotes, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS numVotes
    FROM title_ratings
),
people AS (
    SELECT nconst,
           nullif(nullif(primaryName, ''), '\N') AS primaryName,
           try_cast(regexp_extract(COLUMNS(['birthYear', 'deathYear']), '^ *([+-]?\d+) *$', 1) AS INTEGER),
           string_split(nullif(nullif(COLUMNS(['primaryProfession', 'knownForTitles']), ''), '\N'), ',')
    FROM name_basics
),
credits AS (
    SELECT tconst,
           try_cast(regexp_extract(ordering, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS ordering,
           nullif(nullif(COLUMNS(['nconst', 'category', 'job', 'characters']), ''), '\N')
    FROM title_principals
),
akas AS (
    SELECT titleId,
           try_cast(regexp_extract(ordering, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS ordering,
           nullif(nullif(COLUMNS(['title', 'region', 'language']), ''), '\N'),
           string_split(nullif(nullif(COLUMNS(['types', 'attributes']), ''), '\N'), ','),
           try_cast(regexp_extract(isOriginalTitle, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS isOriginalTitle
    FROM title_akas
),
episodes AS (
    SELECT tconst,
           nullif(nullif(parentTconst, ''), '\N') AS parentTconst,
           try_cast(regexp_extract(COLUMNS(['seasonNumber', 'episodeNumber']), '^ *([+-]?\d+) *$', 1) AS INTEGER)
    FROM title_episode
),
crew AS (
    SELECT tconst, string_split(nullif(nullif(COLUMNS(['directors', 'writers']), ''), '\N'), ',') FROM title_crew
),
updates AS (
    SELECT update_id, tconst, exported_at, landed_at,
           try_cast(regexp_extract(averageRating, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS FLOAT) AS averageRating,
           try_cast(regexp_extract(numVotes, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS numVotes
    FROM rating_updates
),
changes AS (
    SELECT change_id, op, tconst, changed_at, landed_at,
           nullif(nullif(COLUMNS(['titleType', 'primaryTitle', 'originalTitle', 'runtimeMinutes']), ''), '\N'),
           try_cast(regexp_extract(COLUMNS(['isAdult', 'startYear', 'endYear']), '^ *([+-]?\d+) *$', 1) AS INTEGER),
           string_split(nullif(nullif(genres, ''), '\N'), ',') AS genres
    FROM title_updates
),
-- Delivered lines without their carriage return, each with its file's header.
file_lines AS (
    SELECT *,
           regexp_extract(file_path, '[^/]*$') AS file_name,
           line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           regexp_replace(first_value(text) OVER (PARTITION BY file_path ORDER BY line_no), '^\x{FEFF}', '') AS header
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM landing_lines)
),
-- Sets in which repeated rows, repeated list items and empty list items do not count.
distinct_titles AS (SELECT DISTINCT * FROM titles),
distinct_ratings AS (SELECT DISTINCT * FROM ratings),
distinct_people AS (SELECT DISTINCT * FROM people),
rated AS (SELECT * FROM distinct_ratings WHERE averageRating IS NOT NULL AND numVotes > 0),
valid_updates AS (SELECT DISTINCT * FROM updates WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL),
worked_on AS (SELECT DISTINCT nconst, tconst FROM credits WHERE nconst IS NOT NULL),
has_genre AS (SELECT DISTINCT * FROM (SELECT tconst, unnest(genres) AS genre FROM titles) WHERE genre <> ''),
has_profession AS (
    SELECT DISTINCT * FROM (SELECT nconst, unnest(primaryProfession) AS profession FROM people) WHERE profession <> ''
),
known_for AS (SELECT DISTINCT * FROM (SELECT nconst, unnest(knownForTitles) AS tconst FROM people) WHERE tconst <> '')
