SELECT tconst, parentTconst, seasonNumber, episodeNumber FROM episodes
