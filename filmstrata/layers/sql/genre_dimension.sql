SELECT * FROM dim_genres
