SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles FROM people
