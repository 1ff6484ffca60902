SELECT update_id, tconst, make_timestamp(epoch_us(exported_at)) AS exported_at,
       lag(numVotes) OVER (PARTITION BY tconst ORDER BY exported_at, update_id) AS previous_votes, numVotes
FROM (SELECT DISTINCT * FROM updates WHERE numVotes IS NOT NULL)
QUALIFY numVotes::BIGINT - previous_votes >= 100 AND 5 * (numVotes::BIGINT - previous_votes) >= previous_votes
