SELECT nconst, profession, unnest(knownForTitles) AS people_known_for_title
FROM (SELECT nconst, unnest(primaryProfession) AS profession, knownForTitles FROM people)
