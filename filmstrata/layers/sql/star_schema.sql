-- The gold tables. In the facts, repeated rows and repeated or empty list items all count.
dim_titles AS (
    SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes FROM titles
),
dim_peoples AS (SELECT nconst, primaryName, birthYear, deathYear FROM people),
dim_genres AS (SELECT DISTINCT genre, (dense_rank() OVER (ORDER BY genre))::INTEGER AS genre_id FROM has_genre),
dim_professions AS (
    SELECT DISTINCT profession, (dense_rank() OVER (ORDER BY profession))::INTEGER AS profession_id FROM has_profession
),
fact_title_related AS (
    SELECT tconst, genre_id, averageRating, numVotes
    FROM (SELECT tconst, unnest(genres) AS genre FROM titles)
    LEFT JOIN dim_genres USING (genre)
    LEFT JOIN ratings USING (tconst)
),
fact_people_related AS (
    SELECT nconst, unnest(knownForTitles) AS people_known_for_title, profession_id
    FROM (SELECT nconst, unnest(primaryProfession) AS profession, knownForTitles FROM people)
    LEFT JOIN dim_professions USING (profession)
),
fact_final AS (
    SELECT tconst, nconst, profession_id, genre_id, averageRating, numVotes, primaryTitle, originalTitle,
           isAdult, endYear, runtimeMinutes, titleType, startYear
    FROM fact_title_related
    JOIN dim_titles USING (tconst)
    LEFT JOIN fact_people_related ON people_known_for_title = tconst
)
