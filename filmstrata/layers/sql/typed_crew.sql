SELECT tconst, directors, writers FROM crew
