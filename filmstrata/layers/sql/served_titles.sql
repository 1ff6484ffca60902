SELECT * EXCLUDE (primaryTitle) FROM dim_titles
