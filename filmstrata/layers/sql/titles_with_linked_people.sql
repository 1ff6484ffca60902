SELECT tconst, genre_id, averageRating, numVotes, nconst, profession_id
FROM fact_people_related RIGHT JOIN fact_title_related ON people_known_for_title = tconst
