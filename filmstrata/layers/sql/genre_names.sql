SELECT DISTINCT genre FROM has_genre
