SELECT e.tconst, parentTconst, series.primaryTitle AS series_title, own.primaryTitle AS episode_title,
       seasonNumber, episodeNumber, averageRating,
       row_number() OVER viewing AS running_no, lead(e.tconst) OVER viewing AS next_tconst
FROM (SELECT DISTINCT * FROM episodes) e
JOIN distinct_titles series ON series.tconst = parentTconst
LEFT JOIN distinct_titles own ON own.tconst = e.tconst
LEFT JOIN distinct_ratings r ON r.tconst = e.tconst
WINDOW viewing AS (PARTITION BY parentTconst ORDER BY seasonNumber NULLS LAST, episodeNumber NULLS LAST, e.tconst)
