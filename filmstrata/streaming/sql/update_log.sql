SELECT update_id, tconst, averageRating, numVotes, make_timestamp(epoch_us(exported_at)) AS exported_at,
       epoch_us(landed_at) - epoch_us(exported_at) > 3600000000 AS is_late
FROM valid_updates
