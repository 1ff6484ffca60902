WITH versions AS (
    SELECT * FROM name_basics UNION ALL BY NAME SELECT * FROM name_updates
),
people_now AS (
    SELECT nconst, nullif(nullif(primaryName, ''), '\N') AS primaryName,
           string_split(nullif(nullif(COLUMNS(['primaryProfession', 'knownForTitles']), ''), '\N'), ',')
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
)
SELECT nconst, primaryName, unnest(knownForTitles) AS people_known_for_title, nullif(profession, '') AS profession
FROM (SELECT *, unnest(primaryProfession) AS profession FROM people_now)
