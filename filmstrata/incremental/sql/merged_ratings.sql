SELECT tconst, averageRating, numVotes, make_timestamp(epoch_us(exported_at)) AS exported_at
FROM (SELECT * FROM distinct_ratings UNION ALL BY NAME SELECT * FROM valid_updates) states
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY states.exported_at DESC NULLS LAST, update_id DESC) = 1
