SELECT * FROM dim_titles
