SELECT change_id, update_id, tconst, op,
       make_timestamp(epoch_us(changed_at)) AS changed_at,
       make_timestamp(epoch_us(exported_at)) AS exported_at, numVotes
FROM (SELECT DISTINCT change_id, tconst, op, changed_at FROM changes)
JOIN (SELECT DISTINCT update_id, tconst, exported_at, numVotes FROM updates) USING (tconst)
WHERE epoch_us(exported_at) - epoch_us(changed_at) BETWEEN 0 AND 86400000000 - 1
