SELECT tconst, ordering, nconst, category, job, characters FROM credits
