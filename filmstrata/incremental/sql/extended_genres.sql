SELECT genre, (row_number() OVER (ORDER BY first_landed NULLS FIRST, genre))::INTEGER AS genre_id,
       make_timestamp(epoch_us(first_landed)) AS added_at
FROM (
    SELECT genre, min(landed_at) AS first_landed
    FROM (SELECT unnest(genres) AS genre, landed_at FROM changes WHERE op <> 'delete')
    WHERE genre <> '' AND genre NOT IN (SELECT genre FROM dim_genres)
    GROUP BY genre
    UNION ALL SELECT genre, NULL FROM dim_genres
)
