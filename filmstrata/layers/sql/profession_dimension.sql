SELECT * FROM dim_professions
